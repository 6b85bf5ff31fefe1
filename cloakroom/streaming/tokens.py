"""Detect and export new tokens from a stream of tokenized rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.jobs.export import Export
from cloakroom.keys import DOMAIN_TOKEN
from cloakroom.operators.tables import unpivot_tokens
from cloakroom.sinks.tables import VersionedTable
from cloakroom.streaming.runner import StreamRunner, advance_state

TOKEN_SCHEMA = "domain string, token string"


def emit_new_tokens(
    df: DataFrame, columns: Sequence[str], target: VersionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Append each (domain, token) pair to ``target`` in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` would shuffle every copy of a placeholder token to one task. Partial aggregation
    combines them before the shuffle, avoiding that skew. A token is new if its min and max batch timestamps match.
    """
    occurrences_df = unpivot_tokens(df, columns).withColumn(
        "increment", F.current_timestamp()
    )
    tokens_df = occurrences_df.groupBy(DOMAIN_TOKEN).agg(
        (F.min("increment") == F.max("increment")).alias("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if target.has(batch_name):
            advance_state(batch_df)
        else:
            target.append(batch_df.filter("is_new"), batch_name)

    return runner.start(tokens_df, write_batch)


def export_continuously(
    df: DataFrame,
    export: Export,
    runner: StreamRunner,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Run the export once per micro-batch.

    The ledger is the only state and the source of truth for which tokens were delivered, so an unresolved token
    is retried the next time it appears.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        replace(export, max_source_rows=batch_df.count()).run(
            batch_df, clock(), batch_name
        )

    return runner.start(df, write_batch)
