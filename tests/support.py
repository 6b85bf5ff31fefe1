"""Shared test helpers."""

from __future__ import annotations

import json
import sys
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cloakroom.jobs.feeds import FeedRun
from cloakroom.providers import ServiceProvider, StandInService
from cloakroom.session import local_table
from cloakroom.sources.tables import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAND_IN_PROVIDER = ServiceProvider(StandInService())


class Tables:
    """A directory of standard Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self._duckdb.read_parquet(str(path)).create_view(path.stem)

    def sql(self, query: str) -> list[tuple]:
        return self._duckdb.sql(query).fetchall()

    def assert_equal(self, result: DataFrame, query: str) -> None:
        """Assert that ``result`` matches the query's columns and rows, including duplicates and ignoring row order."""
        expected = self._duckdb.sql(query)
        assert result.columns == expected.columns
        assert row_multiset(result.collect()) == row_multiset(expected.fetchall())


class RecordingService(StandInService):
    """Records each successful request body to a file, since calls are made in other processes."""

    def __init__(self, folder: Path) -> None:
        super().__init__()
        folder.mkdir()
        self._folder = folder

    def call(self, direction: str, body: str, credential: str) -> tuple[int, str]:
        status, response = super().call(direction, body, credential)
        if status == 200:
            (self._folder / uuid.uuid4().hex).write_text(body)
        return status, response

    def calls(self) -> list[list[dict]]:
        return [json.loads(path.read_text()) for path in self._folder.iterdir()]

    def asked(self, field: str) -> list[str]:
        return sorted(item[field] for call in self.calls() for item in call)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return local_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def feed_specs(spark: SparkSession, filenames: Iterable[str]) -> DataFrame:
    """Build feed specs for pipe-delimited files with an SSN in the second field. File IDs start at 0."""
    specs = [
        (file_id, name, "", "", "|", [2], ["ssn"], ["digits"], ["int"])
        for file_id, name in enumerate(filenames)
    ]
    return table(spark, SCHEMAS["feed_specs"], specs)


def write_landing_files(folder: Path, files: Mapping[str, bytes]) -> None:
    folder.mkdir(exist_ok=True)
    for name, data in files.items():
        (folder / name).write_bytes(data)


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def content(path: object) -> str:
    """Read an output directory's concatenated part files, or a single control file, as text."""
    path = Path(str(path))
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(part.read_bytes() for part in parts).decode()


def get_failed_statuses(run: FeedRun) -> dict[int, str]:
    """Return the status of each file that is not ``ok``, keyed by file ID."""
    return dict(
        run.report.filter("status != 'ok'").select("file_id", "status").collect()
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows scanned from it."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    return (
        renamed_df.mapInArrow(count_rows, renamed_df.schema).toDF(*df.columns),
        rows_scanned,
    )


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
