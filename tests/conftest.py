"""Shared Spark session and test table fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cloakroom.session import SPLIT_BYTES_KEY, TASK_ROWS_KEY, session_settings
from tests.awkward import write_edge_case_tables
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        # Allow a failed task to be retried, as it would be on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a time zone with DST to catch wall-clock timestamps being treated as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Tables:
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, like=data_root / "sf0.001")
    return Tables(folder)


@pytest.fixture(params=["sample", "awkward"])
def tables(request: pytest.FixtureRequest) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths for very large data."""
    overrides = {
        TASK_ROWS_KEY: "4",
        SPLIT_BYTES_KEY: "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield
