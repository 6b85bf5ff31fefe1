"""Incrementally reconcile batches, retaining full unmatched rows until their counterpart arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.functions.times import format_run_timestamp
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.reconcile import SIDES, TableComparison, is_compared
from cloakroom.operators.tables import union_batches
from cloakroom.session import (
    run_concurrently,
    local_table,
    disable_constraint_propagation,
)
from cloakroom.sinks.reports import report_name, write_report
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import AnyPath, Location, shared_folder


class BatchReconciliation:
    """Incremental reconciliation of rows with the given ``schema``, with state persisted in ``folder``.

    Each key is compared once, in the first batch by which it has appeared on both sides, using the distinct rows
    received so far. Late-arriving rows are ignored. Columns outside the schema, such as the vault's plaintext values,
    are never stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        schema: StructType,
        key: str = "token",
        excluded: Sequence[str] = (),
    ) -> None:
        self._folder = Location(spark, folder)
        self._key = key
        self._columns = schema.names
        empty_df = local_table(spark, [], schema.toDDL())
        self._comparison = TableComparison(empty_df, empty_df, key, excluded)
        key_ddl = empty_df.select(key).schema.toDDL()
        row_type = f"struct<{schema.toDDL()}>"
        result_ddl = "batch date, waited string, outcome string, differing string"

        def open_table(name: str, ddl: str) -> VersionedTable:
            return VersionedTable(spark, self._folder / name, ddl)

        self.pending = open_table(
            "pending", f"{key_ddl}, side string, batch date, row {row_type}"
        )
        self.paired = open_table(
            "paired", f"{key_ddl}, {result_ddl}, master {row_type}, vault {row_type}"
        )
        self.mismatches = open_table(
            "mismatches", self._comparison.mismatches().schema.toDDL()
        )
        self._stats = open_table(
            "column_stats", "column_name string, matched bigint, unmatched bigint"
        )

    def add(self, master: DataFrame, vault: DataFrame, run_ts: datetime) -> None:
        """Reconcile any number of batches, identified by the ``batch`` date column, and report pending master rows.

        Rerunning with the same ``run_ts`` completes an interrupted run.
        """
        spark = master.sparkSession
        run_id = format_run_timestamp(run_ts)
        with disable_constraint_propagation(spark), shared_folder(
            spark
        ).staging() as staging_dir:
            open_df = self._open_rows(master, vault, staging_dir)
            is_paired = (
                F.col("master_batch").isNotNull() & F.col("vault_batch").isNotNull()
            )
            paired_df = self.paired.append(
                self._compare(open_df.filter(is_paired)), run_id
            )
            compared_df = paired_df.filter(is_compared())
            stats_df = compared_df.agg(
                self._comparison.column_totals(F.lit(True)).alias("stats")
            ).select(F.inline("stats"))
            run_concurrently(
                spark,
                lambda: self._stats.append(stats_df, run_id),
                lambda: self.mismatches.append(
                    self._comparison.mismatches(compared_df), run_id
                ),
                lambda: self.pending.replace(open_df.filter(~is_paired), run_id),
            )
            if not (self._folder / report_name("master_only", run_ts)).exists():
                master_only_df = (
                    self.pending.read()
                    .filter(F.col("side") == "master")
                    .select("row.*")
                )
                write_report(
                    master_only_df, self._folder, "master_only", run_ts, self._key
                )

    def column_stats(self) -> DataFrame:
        """Return matched and unmatched counts per column for all keys compared so far."""
        totals = [F.sum(metric).alias(metric) for metric in ("matched", "unmatched")]
        return self._stats.read().groupBy("column_name").agg(*totals)

    def _open_rows(
        self, master: DataFrame, vault: DataFrame, staging_dir: Location
    ) -> DataFrame:
        """Return deduplicated rows for keys not yet paired, with each key's first batch on each side."""
        key, side = self._key, F.col("side")
        incoming_dfs = [
            df.select(
                key,
                F.lit(name).alias("side"),
                "batch",
                F.struct(*self._columns).alias("row"),
            )
            for name, df in zip(SIDES, (master, vault))
        ]
        combined_df = union_batches([*incoming_dfs, self.pending.read()]).dropna(
            subset=[key, "batch"]
        )
        deduped_df = staging_dir.pin(
            combined_df.groupBy(key, "side", "row").agg(F.min("batch").alias("batch"))
        )
        first_batches = [
            F.min(F.when(side == name, F.col("batch"))).alias(f"{name}_batch")
            for name in SIDES
        ]
        open_keys_df = (
            deduped_df.groupBy(key)
            .agg(*first_batches)
            .join(self.paired.read(), key, "left_anti")
        )
        return lookup_join(deduped_df, open_keys_df, [key], "inner")

    def _compare(self, df: DataFrame) -> DataFrame:
        master_batch = F.col("master_batch")
        vault_batch = F.col("vault_batch")
        batch = F.greatest(master_batch, vault_batch)
        row_by_side = {
            name: F.when(F.col("side") == name, F.col("row")) for name in SIDES
        }
        grouped = df.filter(F.col("batch") <= batch).groupBy(
            self._key, master_batch, vault_batch
        )
        paired_df = grouped.agg(
            *[F.min(row).alias(name) for name, row in row_by_side.items()],
            F.greatest(
                *[F.min(row) != F.max(row) for row in row_by_side.values()]
            ).alias("ambiguous"),
        )
        differing = F.when(
            ~F.col("ambiguous"), F.nullif(self._comparison.differing(), F.lit(""))
        )
        outcome = (
            F.when(F.col("ambiguous"), "ambiguous")
            .when(differing.isNull(), "equal")
            .otherwise("different")
        )
        earlier_side = (
            F.when(master_batch < batch, "master")
            .when(vault_batch < batch, "vault")
            .otherwise("none")
        )
        return paired_df.withColumns(
            {
                "batch": batch,
                "waited": earlier_side,
                "outcome": outcome,
                "differing": differing,
            }
        )
