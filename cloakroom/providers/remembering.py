"""A persistent cache for token provider results."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cloakroom.providers.base import TokenProvider
from cloakroom.rules import Direction
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import AnyPath, Location


@dataclass(frozen=True)
class RememberingProvider(TokenProvider):
    """Caches the results of a slow ``provider`` in ``folder`` so that restarted or later runs can reuse them.

    Like a vault, the cache contains plaintext values. It must be deleted manually. Rejected requests are not cached.
    """

    provider: TokenProvider
    folder: AnyPath

    def resolve(self, requests: DataFrame, direction: Direction) -> DataFrame:
        spark = requests.sparkSession
        join_keys = [direction.question, "tokengroup", "tokentemplate"]
        schema = ", ".join(
            f"{column} string" for column in (*join_keys, direction.answer)
        )
        cache = VersionedTable(
            spark, Location(spark, self.folder) / direction.name, schema
        )
        cache_misses = (
            requests.select(*join_keys)
            .dropna()
            .distinct()
            .join(cache.read(), join_keys, "left_anti")
        )
        cache.append(
            self.provider.resolve(cache_misses, direction).dropna(), uuid.uuid4().hex
        )
        # Deduplicate because concurrent runs may have cached the same key.
        return requests.join(cache.read().dropDuplicates(join_keys), join_keys, "left")
