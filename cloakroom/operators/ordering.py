"""Exact row numbering and pagination without shuffling a large table or group into a single partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.lookup import lookup_join
from cloakroom.session import get_max_task_rows
from cloakroom.storage import checkpoint, checkpoint_with_count

CHUNK_COLUMN = "_chunk"
POSITION_COLUMN = "_position"

_PAGE_PIVOTS = 10_000


def add_chunk_offsets(
    rows: DataFrame, within: Sequence[str], **measures: Column
) -> DataFrame:
    """Add each measure's sum over the preceding chunks of the row's group, and rebase positions to 0 per chunk.

    ``rows`` must be materialized and contain ``CHUNK_COLUMN`` and ``POSITION_COLUMN``. A chunk is a contiguous part
    of a group processed by one task, so the window holds one row per task rather than one per input row.
    """
    running_window = Window.partitionBy(*within).orderBy(CHUNK_COLUMN)
    # Wrapping the join key in a struct makes the join null-safe.
    chunk_key = F.struct(*within, CHUNK_COLUMN).alias("_chunk_key")
    chunks, chunk_count = checkpoint_with_count(
        rows.groupBy(*within, CHUNK_COLUMN)
        .agg(
            F.min(POSITION_COLUMN).alias("_chunk_start"),
            *[F.sum(measure).alias(name) for name, measure in measures.items()],
        )
        .select(
            chunk_key,
            "_chunk_start",
            *[
                (F.sum(name).over(running_window) - F.col(name)).alias(name)
                for name in measures
            ],
        )
    )
    offsets = lookup_join(
        rows.select("*", chunk_key),
        chunks,
        ["_chunk_key"],
        hot_keys=(),
        max_entries=chunk_count,
    )
    return offsets.withColumn(
        POSITION_COLUMN, F.col(POSITION_COLUMN) - F.col("_chunk_start")
    ).drop("_chunk_key", "_chunk_start")


def number_chunked_rows(
    rows: DataFrame, within: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers per group, given ordered chunks with consecutive positions in each."""
    offsets = add_chunk_offsets(rows, within, **{output_column: F.lit(1)})
    return offsets.withColumn(
        output_column, F.col(output_column) + F.col(POSITION_COLUMN) + 1
    ).drop(CHUNK_COLUMN, POSITION_COLUMN)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    *,
    within: Sequence[str] = (),
    max_rows: int | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Compute ``row_number()`` for groups of any size.

    Rows are range-partitioned, sorted and then materialized with ``store``, because range boundaries vary between
    evaluations. Pass ``max_rows`` if the row count is known, so that small inputs can use a plain window.
    """
    if max_rows is not None and max_rows <= get_max_task_rows(rows.sparkSession):
        window = Window.partitionBy(*within).orderBy(*order_by)
        return rows.withColumn(
            output_column, F.row_number().over(window).cast("bigint")
        )
    return number_chunked_rows(
        store(_range_partition_rows(rows, [*within, *order_by])), within, output_column
    ).select(*rows.columns, output_column)


def add_running_totals(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add each measure's running total per group, excluding the current row, for groups of any size."""
    offsets = add_chunk_offsets(
        checkpoint(_range_partition_rows(rows, [*within, *order_by])),
        within,
        **measures,
    )
    running_window = Window.partitionBy(*within, CHUNK_COLUMN).orderBy(POSITION_COLUMN)
    totals = {
        name: F.col(name) + F.sum(measure).over(running_window) - measure
        for name, measure in measures.items()
    }
    return offsets.withColumns(totals).drop(CHUNK_COLUMN, POSITION_COLUMN)


def _range_partition_rows(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumns(
        {
            CHUNK_COLUMN: F.spark_partition_id(),
            POSITION_COLUMN: F.monotonically_increasing_id(),
        }
    )


def page(rows: DataFrame, order_by: Sequence[str], offset: int, size: int) -> DataFrame:
    """Skip ``offset`` rows and return the next ``size`` with their ``row_no``, ranked ascending with nulls first.

    ``ORDER BY ... OFFSET`` would merge the leading rows of every partition in one task. Instead, only the key range
    around the page is sorted, which adds at most a few percent of the table regardless of the offset.
    """
    if not order_by:
        raise ValueError("a page needs an order")
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    candidates, skipped_count = _filter_to_rank_range(
        rows, F.struct(*order_by), offset, offset + size
    )
    return (
        number_rows(candidates, order_by, "row_no")
        .select((F.col("row_no") + skipped_count).alias("row_no"), *rows.columns)
        .filter(F.col("row_no").between(offset + 1, offset + size))
    )


def _filter_to_rank_range(
    rows: DataFrame, sort_key: Column, start: int, stop: int
) -> tuple[DataFrame, int]:
    """Return the rows in a key range covering ranks ``start`` to ``stop``, and the number of rows before that range.

    Both bounds are estimated from sampled pivots and validated with an exact count; an invalid bound is ignored.
    """
    total_count = rows.count()
    if total_count <= get_max_task_rows(rows.sparkSession):
        return rows, 0
    fraction = min(1.0, _PAGE_PIVOTS / total_count)
    pivots = checkpoint(rows.sample(fraction, seed=0).select(sort_key.alias("key")))

    def estimate_bound(rank: int, margin: int) -> Column:
        expected_index = min(rank, total_count) * fraction
        index = int(expected_index + margin * (math.sqrt(expected_index) + 1))
        return pivots.orderBy("key").offset(max(index, 0)).limit(1).scalar()

    is_before = F.coalesce(sort_key < estimate_bound(start, -4), F.lit(False))
    is_after = F.coalesce(sort_key > estimate_bound(stop, 4), F.lit(False))
    range_flags = rows.select(is_before.alias("before"), is_after.alias("after"))
    before_count, after_count = range_flags.agg(
        F.count_if("before"), F.count_if("after")
    ).first()
    if total_count - after_count >= stop:
        rows = rows.filter(~is_after)
    return (
        (rows.filter(~is_before), before_count) if before_count <= start else (rows, 0)
    )
