"""Queries over ``token_ledger`` and ``export_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloakroom.jobs.ledger import Ledger
from cloakroom.jobs.summaries import DeliveredTokenBloomFilter
from cloakroom.operators.ledger import audit_runs, delivered_tokens, missed_by_windows
from cloakroom.operators.tables import (
    distinct_tokens,
    unpivot_tokens,
    symmetric_difference,
)
from cloakroom.plans.common import DOMAINS, RUN_TS, load_ledger_tables
from cloakroom.session import local_table
from cloakroom.sources.tables import load_table
from cloakroom.storage import work_folder


def audit_ledger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit runs against the ledger, flagging incomplete runs, count mismatches, redeliveries and the latest run."""
    return audit_runs(*load_ledger_tables(spark, data_dir))


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a working copy of the ledger to each token's first delivery, and return those rows."""
    return Ledger.adopt(
        work_folder(spark, "ledger"), *load_ledger_tables(spark, data_dir)
    ).compact()


def ledger_symmetric_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens found only in the history or only in the ledger, regardless of run."""
    history_df = unpivot_tokens(load_table(spark, data_dir, "ident_history"), DOMAINS)
    ledger_df = load_table(spark, data_dir, "token_ledger").select("domain", "token")
    return symmetric_difference(history_df, ledger_df, "history_only", "ledger_only")


def rows_missed_by_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving and null-timestamp history rows that incremental exports would miss."""
    next_run_df = local_table(spark, [{"run_ts": RUN_TS}], "run_ts timestamp_ntz")
    runs_df = (
        load_table(spark, data_dir, "export_runs").select("run_ts").union(next_run_df)
    )
    history_df = load_table(spark, data_dir, "ident_history")
    missed_df = missed_by_windows(
        history_df, runs_df, changed="updated_at", loaded="loaded_at"
    )
    return missed_df.select("hist_id", "party_id", "reason", "due_run_ts")


def screen_new_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the history tokens that are definitely new, using only a stored Bloom filter of the ledger."""
    delivered_df = delivered_tokens(*load_ledger_tables(spark, data_dir))
    tokens_df = distinct_tokens(load_table(spark, data_dir, "ident_history"), DOMAINS)
    return DeliveredTokenBloomFilter.build(
        delivered_df, work_folder(spark, "delivered-filter")
    ).screen(tokens_df)
