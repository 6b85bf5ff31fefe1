"""Helpers that control where and how often an expression is evaluated."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated only once per row. The result must be used as a top-level column.

    The optimizer inlines a column's expression into every filter and lambda that references it, but does not
    inline through a generator.
    """
    return F.explode_outer(F.array(value))


def arrow_batch_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)
