"""Queries over ``service_calls``, the raw request/response log of the token service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloakroom.operators import service_log
from cloakroom.sinks.tables import publish_table
from cloakroom.sources.tables import load_table
from cloakroom.storage import work_folder


def pair_service_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each request item with its response, and quarantine calls whose responses could be misaligned."""
    calls_df = _load_service_calls(spark, data_dir)
    publish_table(
        service_log.garbled_calls(calls_df), work_folder(spark, "garbled-calls")
    )
    return service_log.pair_items_with_replies(calls_df)


def service_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch succeeded on the first attempt, succeeded on retry or failed."""
    return service_log.batch_outcomes(_load_service_calls(spark, data_dir))


def requeue_unanswered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the unresolved values, so that only those are retried."""
    return publish_table(
        service_log.find_unanswered_values(_load_service_calls(spark, data_dir)),
        work_folder(spark, "queue"),
    )


def service_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail latency per direction and month, for estimating run durations."""
    return service_log.latency_quantiles(_load_service_calls(spark, data_dir))


def _load_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "service_calls")
