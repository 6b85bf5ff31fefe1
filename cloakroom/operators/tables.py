"""General reshaping and aggregation helpers. Every grouping uses partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import clean, token_text
from cloakroom.functions.times import timestamp_ntz_literal
from cloakroom.keys import DOMAIN_TOKEN
from cloakroom.rules import Rule


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def unpivot_domains(
    df: DataFrame, domains: Mapping[str, Sequence[Column]], *id_columns: Column | str
) -> DataFrame:
    """Unpivot each wide row into one row per ``domain``, containing ``id_columns`` and that domain's columns."""
    domain_structs = [
        F.struct(F.lit(domain).alias("domain"), *columns)
        for domain, columns in domains.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*domain_structs)))


def unpivot_tokens(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot to one ``domain`` and ``token`` row per non-null token; the domain is the source column name."""
    domains = {column: [token_text(F.col(column)).alias("token")] for column in columns}
    return unpivot_domains(df, domains, *id_columns).filter(F.col("token").isNotNull())


def distinct_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``domain`` and ``token`` pairs in ``columns``."""
    return (
        unpivot_tokens(df, columns)
        .select(DOMAIN_TOKEN)
        .distinct()
        .select("domain", "token")
    )


def unpivot_values(
    df: DataFrame, rules: Sequence[Rule], *id_columns: Column | str
) -> DataFrame:
    """Unpivot each row into one row per rule, with ``domain``, ``tokengroup``, the ``raw`` value and cleaned ``data``."""
    domains = {
        rule.column: [
            F.lit(rule.tokengroup).alias("tokengroup"),
            F.lit(rule.tokentemplate).alias("tokentemplate"),
            F.lit(rule.dtype).alias("dtype"),
            F.col(rule.column).cast("string").alias("raw"),
            clean(F.col(rule.column), rule.dtype).alias("data"),
        ]
        for rule in rules
    }
    return unpivot_domains(df, domains, *id_columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key (ascending, nulls first) and add the key's ``row_count``."""
    non_key_columns = [column for column in df.columns if column not in keys]
    sort_columns = [column for column in order_by if column in non_key_columns]
    first_row = F.min(
        F.struct(
            *sort_columns,
            *[column for column in non_key_columns if column not in sort_columns],
        )
    )
    grouped_df = df.groupBy(*keys).agg(
        first_row.alias("_first"), F.count("*").alias("row_count")
    )
    return grouped_df.select(*keys, "_first.*", "row_count").select(
        *df.columns, "row_count"
    )


def unique_value_per_key(
    df: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Return one row per key with its single distinct non-null ``value``, or null if it has none or several.

    Comparing min and max takes one shuffle, whereas a distinct count takes two.
    """
    return df.groupBy(*keys).agg(
        F.when(F.min(value) == F.max(value), F.min(value)).alias(output_column)
    )


def symmetric_difference(
    left: DataFrame, right: DataFrame, left_label: str, right_label: str
) -> DataFrame:
    """Return distinct rows found on only one side, with that side's label as ``side``; comparison is null-safe."""
    combined_df = left.withColumn("side", F.lit(1)).unionByName(
        right.withColumn("side", F.lit(2))
    )
    diff_df = (
        combined_df.groupBy(*left.columns)
        .agg(F.bit_or("side").alias("side"))
        .filter(F.col("side") != 3)
    )
    return diff_df.withColumn(
        "side", F.when(F.col("side") == 1, left_label).otherwise(right_label)
    )


def is_any_of(column: str, values: Sequence[str]) -> Column:
    """Build the equivalent of ``isin`` from equality predicates combined with OR.

    For a long ``isin`` list, Parquet's page indexes would filter only on the list's min and max.
    """

    def build_or_tree(predicates: Sequence[str]) -> str:
        mid = len(predicates) // 2
        return (
            f"({build_or_tree(predicates[:mid])} OR {build_or_tree(predicates[mid:])})"
            if mid
            else predicates[0]
        )

    return F.expr(
        build_or_tree(
            [
                f"`{column}` = CAST(X'{value.encode().hex()}' AS STRING)"
                for value in values
            ]
            or ["false"]
        )
    )


def filter_date_range(
    df: DataFrame, column: str, start: datetime | None, end: datetime
) -> DataFrame:
    """Filter to rows dated between the optional ``start`` and ``end``, inclusive; null dates are excluded."""
    df = df.filter(F.col(column) <= timestamp_ntz_literal(end))
    return (
        df
        if start is None
        else df.filter(F.col(column) >= timestamp_ntz_literal(start))
    )
