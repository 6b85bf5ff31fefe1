"""Materialize intermediate results as tables in the shared folder so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cloakroom.session import session_settings
from cloakroom.storage import Location, work_folder

# Upstream shuffle files are never read again once a table is written, so Spark can clean them up immediately.
_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def store(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. If ``folder`` is omitted, the table is retained for the caller."""
    spark = rows.sparkSession
    with session_settings(spark, _STORE_SETTINGS):
        return (folder or work_folder(spark, "corpus")).pin(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
