"""Reconcile two token tables by key and column by column.

The raw tables are never joined directly, because duplicate keys on both sides would cause join fan-out. Each side is
first aggregated to one row per key, and keys with multiple distinct rows are reported instead of compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.names import get_columns, quoted
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.tables import unique_value_per_key

AUDIT_COLUMNS = ("load_date", "source", "original_value")
SIDES = ("master", "vault")


@dataclass(frozen=True)
class TableComparison:
    """Comparison of a ``master`` and a ``vault`` table joined on ``key``; either may contain duplicates.

    Differences in ``excluded`` columns appear in the column statistics but do not count as mismatches.
    """

    master: DataFrame
    vault: DataFrame
    key: str = "token"
    excluded: Sequence[str] = ()

    @classmethod
    def prepare(
        cls,
        master: DataFrame,
        vault: DataFrame,
        *,
        key: str = "token",
        excluded: Sequence[str] = (),
        audit_columns: Sequence[str] = AUDIT_COLUMNS,
        keep_nulls: bool = False,
    ) -> TableComparison:
        """Build a comparison after dropping the vault's audit columns and any master rows containing a null.

        With ``keep_nulls``, only rows with a null key are dropped, from both sides.
        """
        vault = vault.drop(*audit_columns)
        if keep_nulls:
            return cls(
                master.dropna(subset=key), vault.dropna(subset=key), key, excluded
            )
        return cls(
            master.dropna(subset=list(map(quoted, master.columns))),
            vault,
            key,
            excluded,
        )

    @property
    def same_columns(self) -> bool:
        return set(self.master.columns) == set(self.vault.columns)

    def rows(self, side: str) -> DataFrame:
        return {"master": self.master, "vault": self.vault}[side]

    def orphans(self, side: str) -> DataFrame:
        """Return the distinct rows of ``side`` whose key is missing from the other side; null keys never match."""
        return self._by_presence(side, "left_anti")

    def common_rows(self, side: str) -> DataFrame:
        """Return the distinct rows of ``side`` whose key also exists on the other side."""
        return self._by_presence(side, "left_semi")

    def by_key(self) -> DataFrame:
        """Return each key with its ``outcome`` and, per side, the distinct row count and one row as a struct.

        The outcome is ``master_only``, ``vault_only``, ``ambiguous``, ``different`` or ``equal``; the last two become
        ``not_compared`` if the sides have different columns.
        """
        master, vault = (
            self.rows(side)
            .distinct()
            .groupBy(self.key)
            .agg(F.count("*").alias(f"{side}_rows"), F.first(F.struct("*")).alias(side))
            for side in SIDES
        )
        return self._with_outcomes(master, vault)

    def outline(self) -> DataFrame:
        """Compute :meth:`by_key` with row counts capped at 2, using one shuffle per side instead of two."""
        min_row = F.min(F.struct("*"))
        max_row = F.max(F.struct("*"))
        capped_count = F.when(min_row == max_row, 1).otherwise(2)
        master, vault = (
            self.rows(side)
            .groupBy(self.key)
            .agg(capped_count.alias(f"{side}_rows"), min_row.alias(side))
            for side in SIDES
        )
        return self._with_outcomes(master, vault)

    def _with_outcomes(self, master: DataFrame, vault: DataFrame) -> DataFrame:
        outcome = (
            F.when(F.col("vault_rows") == 0, "master_only")
            .when(F.col("master_rows") == 0, "vault_only")
            .when(F.greatest("master_rows", "vault_rows") > 1, "ambiguous")
        )
        if self.same_columns:
            outcome = outcome.when(self.differing() != "", "different").otherwise(
                "equal"
            )
        else:
            outcome = outcome.otherwise("not_compared")
        joined_df = master.join(vault, self.key, "full").fillna(
            0, ["master_rows", "vault_rows"]
        )
        return joined_df.withColumn("outcome", outcome)

    def paired(self) -> DataFrame:
        """Return keys with exactly one distinct row per side, with those rows as ``master`` and ``vault`` structs."""
        master, vault = (
            get_unambiguous_rows(self.rows(side), [self.key], side) for side in SIDES
        )
        return master.join(vault, self.key)

    def totals(self) -> list[Column]:
        """Return summary aggregates over :meth:`by_key`; ``mismatches`` is null if the sides have different columns."""
        outcome = F.col("outcome")
        return [
            *[
                _sum_or_zero(F.col(f"{side}_rows")).alias(f"{side}_rows")
                for side in SIDES
            ],
            *[
                _sum_or_zero(
                    F.when(outcome == f"{side}_only", F.col(f"{side}_rows"))
                ).alias(f"{side}_only")
                for side in SIDES
            ],
            F.count_if(is_compared()).alias("compared_tokens"),
            F.count_if(outcome == "ambiguous").alias("ambiguous_tokens"),
            F.when(F.lit(self.same_columns), F.count_if(outcome == "different")).alias(
                "mismatches"
            ),
        ]

    def column_totals(self, condition: Column) -> Column:
        """Aggregate pairs satisfying ``condition`` into an array of ``column_name``, ``matched`` and ``unmatched``."""
        return F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.count_if(condition & _column_matches(column)).alias("matched"),
                    F.count_if(condition & ~_column_matches(column)).alias("unmatched"),
                )
                for column in self.master.columns
            ]
        )

    def column_stats(self) -> DataFrame:
        """Count matching and mismatching pairs for every column, including the key and excluded columns."""
        return (
            self.paired()
            .agg(self.column_totals(F.lit(True)).alias("stats"))
            .select(F.inline("stats"))
        )

    def mismatches(self, paired_df: DataFrame | None = None) -> DataFrame:
        """Return mismatched row pairs side by side, with the mismatched column names in ``differing``."""
        non_key_columns = [
            column for column in self.master.columns if column != self.key
        ]
        values = [
            F.col(side)[column].alias(f"{side}_{column}")
            for side in ("vault", "master")
            for column in non_key_columns
        ]
        df = self.paired() if paired_df is None else paired_df
        return df.select(self.key, *values, self.differing().alias("differing")).filter(
            F.col("differing") != ""
        )

    def comparability(self) -> DataFrame:
        """Return one row reporting whether the shared keys join one-to-one and both sides have the same columns."""
        shared_keys = self.by_key().filter(F.least("master_rows", "vault_rows") > 0)
        counts = shared_keys.agg(
            *[
                _sum_or_zero(F.col(f"{side}_rows")).alias(f"{side}_common_rows")
                for side in SIDES
            ],
            *[
                F.count_if(F.col(f"{side}_rows") > 1).alias(f"{side}_repeated")
                for side in SIDES
            ],
        )
        status = (
            F.when(
                F.col("master_common_rows") != F.col("vault_common_rows"),
                "row_count_mismatch",
            )
            .when(F.lit(not self.same_columns), "column_mismatch")
            .when(F.greatest("master_repeated", "vault_repeated") > 0, "repeated_keys")
        )
        return counts.withColumn("status", status.otherwise("ok"))

    def _by_presence(self, side: str, how: str) -> DataFrame:
        df, other_df = (
            (self.master, self.vault) if side == "master" else (self.vault, self.master)
        )
        return (
            lookup_join(df, other_df.select(self.key).distinct(), [self.key], how)
            .select(*get_columns(df))
            .distinct()
        )

    def differing(self) -> Column:
        """Return the comma-separated names of compared columns where the ``master`` and ``vault`` structs differ."""
        compared_columns = [
            column
            for column in self.master.columns
            if column not in (self.key, *self.excluded)
        ]
        return F.concat_ws(
            ",",
            *[F.when(~_column_matches(column), column) for column in compared_columns],
        )


def get_unambiguous_rows(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Return keys that have exactly one distinct row, with that row as a struct in ``output_column``."""
    return unique_value_per_key(
        df, keys, F.struct(*get_columns(df)), output_column
    ).filter(F.col(output_column).isNotNull())


def is_compared() -> Column:
    """Return whether a row of :meth:`TableComparison.by_key` was compared column by column."""
    return F.col("outcome").isin("equal", "different")


def batch_column_stats(
    master: DataFrame, batches: DataFrame, batch_column: str, key: str = "token"
) -> DataFrame:
    """Compute column statistics for each vault batch against the full master, with running totals across batches."""
    vault_rows = get_unambiguous_rows(batches, [key, batch_column], "vault")
    stats = (
        vault_rows.join(get_unambiguous_rows(master, [key], "master"), key)
        .groupBy(batch_column)
        .agg(
            TableComparison(master, batches.drop(batch_column), key)
            .column_totals(F.lit(True))
            .alias("stats")
        )
        .select(batch_column, F.inline("stats"))
    )
    running_window = Window.partitionBy("column_name").orderBy(batch_column)
    return stats.withColumns(
        {
            f"total_{metric}": F.sum(metric).over(running_window)
            for metric in ("matched", "unmatched")
        }
    )


def _column_matches(column: str) -> Column:
    return F.col("master")[column].eqNullSafe(F.col("vault")[column])


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
