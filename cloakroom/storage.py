"""Hadoop file system paths and shared storage for intermediate results.

Existing data is never overwritten. Outputs are written to a hidden staging folder and published atomically by a
rename. Only temporary folders created by this process are ever deleted.
"""

from __future__ import annotations

import atexit
import copy
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from os import PathLike
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Location:
    """A file or folder on any Hadoop file system, with an API similar to :class:`pathlib.Path`."""

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, relative_path: str) -> Location:
        segments = [
            segment for segment in relative_path.split("/") if segment not in ("", ".")
        ]
        if ".." in segments:
            raise ValueError(f"{relative_path!r} leads out of {self}")
        return self._at("/".join([self._text, *segments]))

    def _at(self, path: str) -> Location:
        """Return a location for ``path`` on the same file system."""
        location = copy.copy(self)
        location._text = path
        return location

    @property
    def _path(self) -> Any:
        return self._path_class(self._text or "/")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        folder, separator, _ = self._text.rpartition("/")
        return self._at(folder if separator else ".")

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._text)

    @property
    def uri(self) -> str:
        """The fully qualified, escaped URI of the path."""
        return (
            self._path_class(self._fs.makeQualified(self._path).toString())
            .toUri()
            .toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[Location]:
        """List this folder's non-hidden entries sorted by name, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small control file as text."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small control file atomically."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Create a hidden staging subfolder and delete it, with any remaining contents, on exit.

        It may contain plaintext values, so it is also deleted on JVM shutdown, e.g. when this process is killed.
        """
        folder = self / f"_staging-{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)
            self._fs.cancelDeleteOnExit(folder._path)

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging path to write to, and rename it to this location if the block succeeds."""
        if self.exists():
            raise FileExistsError(str(self))
        with self.parent.staging() as staging:
            staging_path = staging / "draft"
            yield staging_path
            staging_path.move_to(self)

    def read_table(self, schema: StructType | str) -> DataFrame:
        return strict_reader(self.spark, schema).parquet(self.literal)

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a Parquet table in this folder, so the result survives executor loss."""
        table_path = self / f"pinned-{uuid.uuid4().hex}"
        rows.write.parquet(str(table_path))
        return table_path.read_table(rows.schema)

    def pin_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` with :meth:`pin` and also return the row count."""
        observed_df, observation = observe_metrics(rows, F.count("*").alias("rows"))
        return self.pin(observed_df), observation.get["rows"]


AnyPath = str | PathLike | Location


def strict_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, regardless of the session configuration."""
    return spark.read.schema(schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; a local session without it gets one for this process."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="cloakroom-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Location(spark, path)


def work_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared folder for results that must remain readable by the caller."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage. Unlike staged data, the checkpoint outlives the job."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitioning is preserved, and lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def observe_metrics(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Collect ``metrics`` during the next action on the returned DataFrame, avoiding a second pass."""
    observation = Observation()
    return rows.observe(observation, *metrics), observation


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with :func:`checkpoint` and also return the row count."""
    observed_df, observation = observe_metrics(rows, F.count("*").alias("rows"))
    return checkpoint(observed_df), observation.get["rows"]
