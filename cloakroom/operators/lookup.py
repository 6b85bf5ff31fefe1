"""Many-to-one joins that handle data skew by salting hot keys.

Placeholder identifiers and nulls make hot keys common. Adaptive query execution cannot split skewed partitions when
the other side of the join is an aggregate, as lookup tables nearly always are. Hot keys are therefore detected up front
and only their lookup entries are replicated. Detection affects partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.session import get_max_task_rows

# Expected number of sampled rows for a key whose row count equals the per-task limit.
_EXPECTED_HITS = 200
_SALT_COLUMN = "_salt"


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample just enough of ``df`` for :func:`find_hot_keys` to detect every key that would overload a task."""
    return df.sample(
        min(1.0, _EXPECTED_HITS / get_max_task_rows(df.sparkSession)), seed=0
    )


def find_hot_keys(
    sample_df: DataFrame, *keys: Sequence[Column | str]
) -> list[list[int]]:
    """Return the hot value hashes for each key (a sequence of columns) in a :func:`sample_for_skew` sample.

    All keys are checked in one pass. Only hashes leave the executors, so no plaintext ends up in a query plan.
    """
    hashes = sample_df.select(
        F.posexplode(F.array(*[F.xxhash64(*key) for key in keys])).alias(
            "key_no", "hash"
        )
    )
    min_hits = min(_EXPECTED_HITS, get_max_task_rows(sample_df.sparkSession)) // 2
    return select_hot_key_hashes(
        hashes.groupBy("key_no", "hash").count(), len(keys), min_hits
    )


def select_hot_key_hashes(
    counts: DataFrame, num_keys: int, min_count: int
) -> list[list[int]]:
    """Return, per ``key_no``, each ``hash`` whose ``count`` exceeds both ``min_count`` and the average rows per slice.

    Keys below the threshold cannot skew a shuffle, and the number of hot keys is bounded by the number of slices.
    """
    rows_per_slice = counts.agg(F.sum("count")).scalar() / (
        num_keys * _num_slices(counts.sparkSession)
    )
    hot_keys = (
        counts.filter(F.col("count") > F.greatest(F.lit(min_count), rows_per_slice))
        .select("key_no", "hash")
        .collect()
    )
    return [
        [row.hash for row in hot_keys if row.key_no == key_no]
        for key_no in range(num_keys)
    ]


def _num_slices(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    hot_keys: Sequence[int] | None = None,
    max_entries: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key; ``how`` is left, inner, left_semi or left_anti.

    Pass ``max_entries`` if the size of ``lookup_df`` is known, so that a small table can be broadcast. Otherwise
    ``df`` is sampled for skew, unless the caller supplies ``hot_keys`` from a table that is cheaper to scan.
    """
    spark = df.sparkSession
    if max_entries is not None and max_entries <= get_max_task_rows(spark):
        return df.join(F.broadcast(lookup_df), list(on), how)
    if hot_keys is None:
        [hot_keys] = find_hot_keys(sample_for_skew(df), on)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    # Salting by input partition distributes even exact duplicates and is deterministic across task retries.
    num_slices = _num_slices(spark)
    is_hot = F.xxhash64(*on).isin(*hot_keys)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_slices).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, num_slices - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn(_SALT_COLUMN, F.explode(salts)), [*on, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)
