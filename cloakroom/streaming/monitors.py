"""Monitoring tables maintained by streaming queries: pending orphan tokens and token service health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.service_log import daily_health
from cloakroom.sinks.tables import KeyedTable
from cloakroom.storage import AnyPath
from cloakroom.streaming.runner import StreamRunner

_ORPHAN_SCHEMA = "token string, side string, arrivals bigint"
_HEALTH_SCHEMA = (
    "call_day date, direction string, call_count bigint, retries bigint, unauthorized bigint, "
    "other_failures bigint, mean_latency_ms double, max_latency_ms int"
)


def orphan_table(spark: SparkSession, path: AnyPath) -> KeyedTable:
    return KeyedTable(spark, path, _ORPHAN_SCHEMA, ["token"])


def health_table(spark: SparkSession, path: AnyPath) -> KeyedTable:
    return KeyedTable(spark, path, _HEALTH_SCHEMA, ["call_day", "direction"])


def track_orphans(
    master_df: DataFrame, vault_df: DataFrame, target: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert tokens seen in only one of the two streams into ``target``, deleting them permanently once matched."""
    events_df = master_df.dropna().select("token", F.lit(True).alias("in_master"))
    events_df = events_df.unionByName(
        vault_df.select("token", F.lit(False).alias("in_master")).dropna()
    )
    side = F.when(F.bool_and("in_master"), "master_only").when(
        ~F.bool_or("in_master"), "vault_only"
    )
    tokens_df = events_df.groupBy("token").agg(
        side.alias("side"), F.count("*").alias("arrivals")
    )
    return runner.upsert(tokens_df, target, keep=F.col("side").isNotNull())


def track_service_health(
    calls_df: DataFrame, target: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert daily health metrics into ``target``. A late-arriving call updates the day it was made."""
    return runner.upsert(daily_health(calls_df), target)
