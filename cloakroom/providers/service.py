"""A token provider backed by a remote batch service."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cloakroom.functions.payloads import BATCH_ITEMS
from cloakroom.providers.base import TokenProvider
from cloakroom.providers.client import ServiceClient, TokenService
from cloakroom.rules import Direction


@dataclass(frozen=True)
class ServiceProvider(TokenProvider):
    """Calls a token service from Spark tasks, sending at most ``batch_items`` values per request.

    A 401 response whose body contains ``expired_message`` triggers one retry with a new credential. Any other
    error fails the task, which Spark then retries. ``callers`` sets the number of request partitions. An item
    succeeds only if its status is ``ok_status``.
    """

    service: TokenService
    batch_items: int = BATCH_ITEMS
    callers: int | None = None
    expired_message: str = "expired"
    ok_status: str = "ok"

    def resolve(self, requests: DataFrame, direction: Direction) -> DataFrame:
        client = ServiceClient(
            self.service, direction, self.expired_message, self.ok_status
        )
        request_columns = [direction.question, "tokengroup", "tokentemplate"]
        batch_size = self.batch_items

        def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    request_batch = batch.slice(start, batch_size)
                    results = client.ask(
                        request_batch.select(request_columns).to_pylist()
                    )
                    string_type = request_batch.schema.field(direction.question).type
                    yield request_batch.append_column(
                        direction.answer, pa.array(results, string_type)
                    )

        if self.callers:
            requests = requests.repartition(self.callers, *request_columns)
        return requests.mapInArrow(
            fetch,
            StructType([*requests.schema, StructField(direction.answer, StringType())]),
        )
