"""Queries that compare ``master_tokens`` with ``token_vault``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import month_start, format_run_timestamp
from cloakroom.jobs.promotion import BatchReconciliation
from cloakroom.jobs.reconcile import reconcile, reconcile_batches
from cloakroom.jobs.summaries import update_overlap
from cloakroom.operators.ordering import number_rows
from cloakroom.operators.orphans import (
    orphan_tokens,
    orphans_by_source,
    padding_twins,
    unrecorded_and_unused,
)
from cloakroom.operators.reconcile import (
    AUDIT_COLUMNS,
    SIDES,
    TableComparison,
    batch_column_stats,
)
from cloakroom.operators.tables import union_batches
from cloakroom.plans.common import ACCOUNT_RULE, DOMAINS, RUN_TS
from cloakroom.session import run_concurrently
from cloakroom.sinks.reports import REPORT_ORDER, report_lines, write_report
from cloakroom.sources.tables import load_table
from cloakroom.storage import work_folder

# Each system numbers revisions independently, so the values are not comparable.
EXCLUDED_COLUMNS = ("revision",)


def reconcile_master_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reconciliation, write its reports and return the one-row summary."""
    comparison = TableComparison.prepare(
        *_load_master_and_vault(spark, data_dir, as_stored=True),
        excluded=EXCLUDED_COLUMNS,
    )
    return (
        reconcile(comparison, work_folder(spark, "reconciliation"), RUN_TS)
        .summary()
        .drop("status")
    )


def check_comparable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both tables have the same columns and that their shared tokens join one-to-one."""
    input_dfs = _load_master_and_vault(spark, data_dir, as_stored=True)
    raw_counts = [
        df.agg(F.count("*")).scalar().alias(f"{side}_raw_rows")
        for side, df in zip(SIDES, input_dfs)
    ]
    return TableComparison.prepare(*input_dfs).comparability().select(*raw_counts, "*")


def reconcile_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches per column across the shared tokens."""
    return _comparison(spark, data_dir).column_stats()


def reconcile_mismatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a side-by-side report of the shared tokens whose rows differ, ignoring the excluded columns."""
    return write_report(
        _comparison(spark, data_dir).mismatches(),
        work_folder(spark, "reports"),
        "mismatches",
        RUN_TS,
    )


def reconcile_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's distinct rows for the tokens present in both tables."""
    comparison = _comparison(spark, data_dir)
    return union_batches(
        comparison.common_rows(side).select(F.lit(side).alias("side"), "*")
        for side in SIDES
    )


def reconcile_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's outcome using null-safe equality, keeping master rows with null attributes."""
    comparison = TableComparison.prepare(
        *_load_master_and_vault(spark, data_dir),
        excluded=EXCLUDED_COLUMNS,
        keep_nulls=True,
    )
    return comparison.by_key().select("token", "master_rows", "vault_rows", "outcome")


def write_orphan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each side's orphans as a sorted report, and return the reports' numbered lines."""
    comparison = _comparison(spark, data_dir)
    report_dir = work_folder(spark, "reports")

    def write_side_report(side: str) -> DataFrame:
        orphans_df = write_report(
            comparison.orphans(side), report_dir, f"{side}_only", RUN_TS
        )
        return report_lines(orphans_df, comparison.key).withColumn(
            "side", F.lit(f"{side}_only")
        )

    lines_df = union_batches(
        run_concurrently(spark, *[partial(write_side_report, side) for side in SIDES])
    )
    return number_rows(lines_df, REPORT_ORDER, "line_no", within=["side"]).select(
        "side", "line_no", "line"
    )


def reconcile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the master against each source system's vault entries."""
    master_df, vault_df = _load_master_and_vault(spark, data_dir)
    return orphans_by_source(master_df.dropna(), vault_df)


def reconcile_history_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all history token columns against the vault, and write a report of the tokens missing from it."""
    history_df, vault_df = (
        load_table(spark, data_dir, table) for table in ("ident_history", "token_vault")
    )
    report_dir = work_folder(spark, "reports")
    orphans_df = report_dir.pin(
        unrecorded_and_unused(
            history_df, [*DOMAINS, ACCOUNT_RULE.column], "party_id", vault_df
        ).select(
            "token",
            F.when(F.col("in_vault"), "vault_only")
            .otherwise("history_only")
            .alias("side"),
            F.col("rows").alias("history_rows"),
            F.col("owners").alias("party_count"),
        )
    )
    write_report(
        orphans_df.filter(F.col("side") == "history_only").drop("side"),
        report_dir,
        "history_only",
        RUN_TS,
    )
    return orphans_df


def rematch_trimmed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of orphan tokens that differ only in trailing spaces."""
    master_df, vault_df = _load_master_and_vault(spark, data_dir)
    return padding_twins(orphan_tokens(master_df.dropna(), vault_df))


def rematch_orphans_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile in monthly batches, carrying orphans forward until they are matched."""
    master_df, vault_df = _load_master_and_vault(spark, data_dir)
    progress_df = reconcile_batches(
        master_df.dropna().select(
            "token", month_start(F.col("created_on")).alias("batch")
        ),
        vault_df.select(
            "token", month_start(F.col("load_date")).alias("batch")
        ).dropna(),
        work_folder(spark, "arrivals"),
        format_run_timestamp(RUN_TS),
    )
    return progress_df.withColumnRenamed("batch", "batch_month")


def compare_promoted_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each token's columns in the first month it exists on both sides, and report which side arrived first."""
    master_df, vault_df = _load_master_and_vault(spark, data_dir)
    state = BatchReconciliation(
        spark,
        work_folder(spark, "promotion"),
        master_df.schema,
        excluded=EXCLUDED_COLUMNS,
    )
    state.add(
        master_df.dropna().withColumn("batch", month_start(F.col("created_on"))),
        vault_df.withColumn("batch", month_start(F.col("load_date"))),
        RUN_TS,
    )
    return state.paired.read().select(
        "token", F.col("batch").alias("paired_month"), "waited", "outcome", "differing"
    )


def merge_batch_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column match counts for each monthly vault load against the master, with running totals."""
    master_df, vault_df = _load_master_and_vault(spark, data_dir)
    loads_df = vault_df.dropna(subset="load_date").withColumn(
        "batch_month", month_start(F.col("load_date"))
    )
    return batch_column_stats(
        master_df.dropna(), loads_df.drop(*AUDIT_COLUMNS), "batch_month"
    )


def estimate_token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between master and vault per token group from stored sketches."""
    return update_overlap(
        *_load_master_and_vault(spark, data_dir),
        work_folder(spark, "sketches"),
        format_run_timestamp(RUN_TS),
    )


def _load_master_and_vault(
    spark: SparkSession, data_dir: str, as_stored: bool = False
) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, table, as_stored=as_stored)
        for table in ("master_tokens", "token_vault")
    ]


def _comparison(spark: SparkSession, data_dir: str) -> TableComparison:
    return TableComparison.prepare(
        *_load_master_and_vault(spark, data_dir), excluded=EXCLUDED_COLUMNS
    )
