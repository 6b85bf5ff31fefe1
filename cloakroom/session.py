"""Spark session creation, library configuration and session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TASK_ROWS_KEY = "spark.cloakroom.taskRows"
SPLIT_BYTES_KEY = "spark.cloakroom.splitBytes"


def get_session(app_name: str = "cloakroom") -> SparkSession:
    """Get or create the session for CLI runs. Master, memory and shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows allowed per join key, window partition or broadcast."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the input split size: the number of bytes each task reads from a landed file."""
    return int(spark.conf.get(SPLIT_BYTES_KEY, str(64 << 20)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_constraint_propagation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable constraint propagation, since the number of constraints can explode on wide schemas."""
    return session_settings(spark, {"spark.sql.constraintPropagation.enabled": "false"})


def local_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of configuration or metrics, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Wrap each action separately so every thread gets its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
