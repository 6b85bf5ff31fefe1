"""Parquet tables that persist across job runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.session import run_concurrently, local_table
from cloakroom.storage import AnyPath, Location, strict_reader


def publish_table(df: DataFrame, folder: Location) -> DataFrame:
    """Write a new table atomically and return a DataFrame that reads it back."""
    with folder.publishing() as staging_path:
        df.write.parquet(str(staging_path))
    return folder.read_table(df.schema)


def write_tables(folder: Location, **tables: DataFrame) -> None:
    """Write several new tables concurrently, each to ``<folder>/<name>``."""
    run_concurrently(
        folder.spark,
        *[partial(df.write.parquet, str(folder / name)) for name, df in tables.items()],
    )


class VersionedTable:
    """A table that supports appends and full replacement, laid out as ``<path>/v<version>/<name>/``.

    Readers see the latest version. Writes are idempotent by name, so restarting a job or replaying a micro-batch
    is safe. Old versions must be deleted manually.
    """

    def __init__(self, spark: SparkSession, path: AnyPath, schema: str) -> None:
        self._root = Location(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been written."""
        # List each write's path explicitly: Spark would treat two reads of a growing folder as the same table.
        paths = [folder.literal for folder in self._version().children()]
        if not paths:
            return local_table(self._root.spark, [], self._schema)
        return strict_reader(self._root.spark, self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def has(self, name: str) -> bool:
        return (self._version() / name).exists()

    def write_count(self) -> int:
        return len(self._version().children())

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to the current version and return the rows stored under ``name``."""
        folder = self._version() / name
        if folder.exists():
            return folder.read_table(self._schema)
        return publish_table(df.select(*self._columns), folder)

    def replace(
        self, df: DataFrame, name: str, check: Callable[[], object] = lambda: None
    ) -> None:
        """Commit ``df`` as the next version unless ``check`` raises. ``df`` may be derived from the current version."""
        if not self.has(name):
            with self._next_version(name) as folder:
                df.select(*self._columns).write.parquet(str(folder))
                check()

    def merge(
        self, df: DataFrame, name: str, label_column: str = "action"
    ) -> DataFrame:
        """Like :meth:`replace`, but partition by ``label_column`` and return the stored rows with their labels.

        Labels are stored only in partition paths, which keeps them out of the table schema and avoids computing
        the merge twice.
        """
        if not self.has(name):
            with self._next_version(name) as folder:
                df.select(*self._columns, label_column).write.partitionBy(
                    label_column
                ).parquet(str(folder))
        return (self._version() / name).read_table(
            f"{self._schema}, {label_column} string"
        )

    def _version(self, ahead: int = 0) -> Location:
        latest_version = max(
            (int(version.name[1:]) for version in self._root.children()), default=0
        )
        return self._root / f"v{latest_version + ahead:06d}"

    @contextmanager
    def _next_version(self, name: str) -> Iterator[Location]:
        with self._version(ahead=1).publishing() as staging_path:
            yield staging_path / name


class KeyedTable:
    """A merge-on-read table with one row per key. Changes are appended to a log to avoid rewriting the table.

    Reads return the latest change per key. After ``compact_after`` writes, the log is compacted into a new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 200,
    ) -> None:
        self._log = VersionedTable(
            spark, path, f"{schema}, _present boolean, _turn int"
        )
        self._keys = keys
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        return self._latest().drop("_present", "_turn")

    def has(self, name: str) -> bool:
        return self._log.has(name)

    def apply(
        self, changes: DataFrame, name: str, present: Column | None = None
    ) -> None:
        """Upsert ``changes``, deleting keys that fail the optional ``present`` condition. Idempotent by ``name``."""
        sequence_number = self._log.write_count()
        metadata_columns = {
            "_present": F.lit(True if present is None else present),
            "_turn": F.lit(sequence_number),
        }
        self._log.append(changes.withColumns(metadata_columns), name)
        if sequence_number >= self._compact_after:
            self._log.replace(
                self._latest().withColumn("_turn", F.lit(0)), f"up-to-{name}"
            )

    def _latest(self) -> DataFrame:
        latest_df = (
            self._log.read()
            .groupBy(*self._keys)
            .agg(F.max_by(F.struct("*"), "_turn").alias("_latest"))
        )
        return latest_df.select("_latest.*").filter("_present")
