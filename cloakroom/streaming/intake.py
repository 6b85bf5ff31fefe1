"""Tokenize records as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.tokenize import (
    TOKEN_SUFFIX,
    attach_provider_results,
    question,
    replace_with_tokens,
)
from cloakroom.providers.base import TokenProvider
from cloakroom.rules import TOKENIZE, Rule, validate_rules
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import shared_folder
from cloakroom.streaming.runner import StreamRunner


def tokenize_stream(
    records: DataFrame,
    key: str,
    rules: Sequence[Rule],
    provider: TokenProvider,
    output: VersionedTable,
    unresolved: VersionedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Tokenize records and append them to ``output``, deduplicating by ``key`` no matter how late duplicates arrive.

    A value without a token becomes null, and its record's ``key`` and ``domain`` are appended to ``unresolved``.
    Deduplication uses the keys already in ``output``, so there is no streaming state that could contain plaintext.
    """
    validate_rules(rules, records.columns)
    misses = [
        F.when(
            question(rule, TOKENIZE).isNotNull()
            & F.col(rule.column + TOKEN_SUFFIX).isNull(),
            rule.column,
        )
        for rule in rules
    ]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if output.has(batch_name):
            return
        # Keys mostly increase over time, so a range filter lets Parquet skip nearly all of the stored table.
        min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
        existing_keys = (
            output.read().select(key).filter(F.col(key).between(min_key, max_key))
        )
        with shared_folder(records.sparkSession).staging() as scratch:
            new_records = scratch.pin(
                batch_df.dropDuplicates([key]).join(existing_keys, key, "left_anti")
            )
            results_df = attach_provider_results(
                new_records, rules, provider, TOKENIZE, TOKEN_SUFFIX
            )
            tokenized_df = scratch.pin(
                replace_with_tokens(
                    results_df.withColumn("_missed", F.array(*misses)), rules
                )
            )
            unresolved.append(
                tokenized_df.select(key, F.explode("_missed").alias("domain")).dropna(),
                batch_name,
            )
            output.append(tokenized_df, batch_name)

    return runner.start(records, process_batch)
