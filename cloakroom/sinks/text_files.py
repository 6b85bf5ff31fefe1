"""Writers for sorted text outputs with exact names.

Every output is a folder with the requested name, regardless of size. Concatenating its ``part-*`` files in name order
gives the full text, so tasks can write in parallel. Only the first part contains the header, and an empty output has
one empty part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf
from cloakroom.session import local_table
from cloakroom.storage import Location
from cloakroom.task_files import TaskFolder, spread

PART_COLUMN = "_part"

_MAX_PART_BYTES = 128 << 20
_MIN_PART_LINES = 100
# Spark numbers its part files with five digits, so only this many sort correctly by name.
_MAX_PARTS = 100_000
_NOTE_FILE = "_note"


class TextSize(NamedTuple):
    lines: int = 0
    bytes: int = 0


def text_size(line: Column) -> Column:
    """Aggregate the non-null lines into a struct with the fields of :class:`TextSize`."""
    total_bytes = F.coalesce(F.sum(F.octet_length(line) + 1), F.lit(0))
    return F.struct(F.count(line).alias("lines"), total_bytes.alias("bytes"))


def partition_by_range(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size: TextSize | None = None,
    *,
    progress: str | None = None,
) -> DataFrame:
    """Range-partition ``df`` with one partition per part file. Omitting ``size`` costs an extra pass over ``line``.

    Spark computes all rows an extra time to sample the range boundaries. To avoid this, set ``progress`` to a column
    holding each row's relative position in the sort order, uniformly distributed from 0 to 1. That column is then
    replaced by the partition ID in ``PART_COLUMN``.
    """
    size = size or TextSize(*df.agg(text_size(F.col("line"))).first()[0])
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size.lines // _MIN_PART_LINES + 1,
    )
    num_partitions = min(
        max(math.ceil(size.bytes / _MAX_PART_BYTES), parallelism), _MAX_PARTS
    )
    if progress is None:
        return df.repartitionByRange(num_partitions, *order_by)
    partition_id = F.least(
        (F.col(progress) * num_partitions).cast("int"), F.lit(num_partitions - 1)
    )
    return (
        df.withColumn(PART_COLUMN, partition_id)
        .drop(progress)
        .repartitionById(num_partitions, PART_COLUMN)
    )


def write_text_file(
    lines: DataFrame,
    target: Location,
    order_by: Sequence[Column | str],
    *,
    header: str | None = None,
    size: TextSize | None = None,
) -> None:
    """Write the ``line`` column to a single output, preceded by an optional ``header``."""
    headers = local_table(
        lines.sparkSession, [] if header is None else [{"line": header}], "line string"
    )
    sort_keys = ["_is_data", *order_by]
    with target.publishing() as staging_path:
        partitioned_df = partition_by_range(
            _prepend_headers(lines, headers), sort_keys, size
        )
        partitioned_df.sortWithinPartitions(*sort_keys).select("line").write.text(
            str(staging_path)
        )


def write_text_files(
    lines: DataFrame,
    folder: Location,
    output_names: DataFrame,
    *,
    key: str,
    order_by: Sequence[Column | str],
    header: str | None = None,
    size: TextSize | None = None,
) -> None:
    """Write the ``line`` column to one output per value of ``key``, in a single job.

    ``output_names`` maps each ``key`` to its ``name``, a path inside ``folder``. Keys with no lines still get an output.
    """
    headers = output_names.select(
        key, F.lit(header).cast("string").alias("line")
    ).dropna()
    sort_keys = ["_is_data", *order_by]
    with folder.staging() as staging:
        stage_parts(
            partition_by_range(
                _prepend_headers(lines, headers), [key, *sort_keys], size
            ),
            staging,
            key,
            sort_keys,
        )
        is_published = publish_parts(staging, key, F.col("name"), F.lit(staging.name))
        if failure_count := spread(output_names, "name").filter(~is_published).count():
            raise FileExistsError(
                f"{failure_count} outputs could not be put in place under {folder}"
            )


def write_small_files(
    df: DataFrame, folder: Location, name: Column, text: Column
) -> None:
    """Write one plain control file per row, such as a trigger file, into an unpublished folder."""
    destination = TaskFolder(folder.uri)
    files = spread(df.select(name.alias("name"), text.alias("text")), "name")
    files.foreach(lambda file: destination.write(file.name, [file.text.encode()]))


def stage_parts(
    partitioned_df: DataFrame,
    staging: Location,
    key: str,
    order_by: Sequence[Column | str],
) -> None:
    """Stage the ``line`` column of a :func:`partition_by_range` result for publishing, without another shuffle."""
    writer = (
        partitioned_df.sortWithinPartitions(key, *order_by)
        .select(key, "line")
        .write.partitionBy(key)
    )
    # The staging folder has no concurrent readers, so tasks can safely commit their own files in parallel.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).text(
        str(staging / "parts")
    )


def publish_parts(staging: Location, key: str, name: Column, note: Column) -> Column:
    """Build an expression that moves each ``key``'s staged parts to ``name``, next to ``staging``, with a ``note``.

    It evaluates to true if an output with that note exists afterwards, which makes task retries idempotent. Existing
    outputs are never overwritten, and rows with a null name are skipped.
    """
    staged_path = F.concat(
        F.lit(f"{staging.name}/parts/{key}="), F.col(key).cast("string")
    )
    return arrow_batch_udf(
        partial(_publish, TaskFolder(staging.parent.uri)), "boolean"
    )(staged_path, name, note)


def read_output_note(folder: Location, name: Column) -> Column:
    """The note of the output ``name``: null if nothing is there, and empty if something else is."""
    return arrow_batch_udf(partial(_note, TaskFolder(folder.uri)), "string")(name)


def _prepend_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Union the data and header lines. Headers get a null ``_is_data`` so that they sort first."""
    return lines.withColumn("_is_data", F.lit(True)).unionByName(
        headers, allowMissingColumns=True
    )


def _publish(folder: TaskFolder, staged_path: str, name: str | None, note: str) -> bool:
    with suppress(OSError, ValueError):
        if name and not folder.exists(name):
            if not folder.parts(staged_path):
                folder.write(f"{staged_path}/part-00000.txt", [])
            folder.write(f"{staged_path}/{_NOTE_FILE}", [note.encode()])
            folder.move(staged_path, name)
    return _note(folder, name) == note


def _note(folder: TaskFolder, name: str | None) -> str | None:
    with suppress(OSError, ValueError):
        if name and folder.exists(name):
            return b"".join(
                folder.blocks(folder.parts(f"{name}/{_NOTE_FILE}"))
            ).decode()
    return None
