"""Queries that audit and update ``token_vault``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cloakroom.functions.times import format_run_timestamp
from cloakroom.jobs.vault import issue_tokens, repair_vault, archive_unused_entries
from cloakroom.operators.service_log import extract_vault_entries
from cloakroom.operators.tables import unpivot_tokens, union_batches
from cloakroom.operators.vault import (
    find_conflicts,
    merge_provider_results,
    search_tokens,
    resolve_chains,
)
from cloakroom.plans.common import ACCOUNT_RULE, DOMAINS, RULES, RUN_TS, TEST_KEY
from cloakroom.providers import DigestProvider
from cloakroom.sinks.tables import VersionedTable
from cloakroom.sources.tables import SCHEMAS, load_table
from cloakroom.storage import work_folder

# Matches a control character, two uppercase letters before a digit, or a caret before a lowercase letter.
SUSPICIOUS_TOKEN_PATTERN = r"[\x00-\x1F]|[A-Z]{2}[0-9]|\^[a-z]"

RETENTION_CUTOFF = datetime(2025, 10, 1)

DICTIONARY_SCHEMA = (
    "tokengroup string, token string, original_value string, load_date timestamp_ntz"
)


def search_vault_tokens(
    spark: SparkSession, data_dir: str, pattern: str = SUSPICIOUS_TOKEN_PATTERN
) -> DataFrame:
    """Return the tokens that match a case-sensitive regular expression, with the match position."""
    return search_tokens(_load_vault(spark, data_dir), pattern)


def vault_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens whose vault mapping is not one-to-one."""
    return find_conflicts(_load_vault(spark, data_dir))


def unwind_token_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identifiers that were tokenized more than once to their original plaintext values."""
    return resolve_chains(_load_vault(spark, data_dir))


def issue_missing_tokens(
    spark: SparkSession, data_dir: str, key: bytes = TEST_KEY
) -> DataFrame:
    """Add a keyed digest token to a working copy of the vault for each missing intake identifier."""
    vault = VersionedTable(spark, work_folder(spark, "vault"), SCHEMAS["token_vault"])
    vault.append(_load_vault(spark, data_dir), "copied")
    intake_df = load_table(spark, data_dir, "party_intake")
    return issue_tokens(
        intake_df, RULES, vault, DigestProvider(key), source="intake", run_ts=RUN_TS
    )


def merge_responses_into_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vault entries and successful service responses into a stored lookup table, and report each row's action."""
    merged_df = merge_provider_results(
        _load_vault(spark, data_dir),
        extract_vault_entries(load_table(spark, data_dir, "service_calls")),
    )
    return VersionedTable(
        spark, work_folder(spark, "dictionary"), DICTIONARY_SCHEMA
    ).merge(merged_df, format_run_timestamp(RUN_TS))


def repair_vault_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the master's attributes and missing tokens into a stored copy of the vault."""
    work_dir = work_folder(spark, "repair")
    return repair_vault(
        load_table(spark, data_dir, "master_tokens"),
        _load_vault(spark, data_dir),
        target=VersionedTable(spark, work_dir / "vault", SCHEMAS["token_vault"]),
        report_dir=work_dir,
        attributes=["issuer", "status", "created_on"],
        run_ts=RUN_TS,
    )


def retire_unused_vault_entries(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive old, unreferenced entries from a copy of the vault, and return each token's retention state."""
    work_dir = work_folder(spark, "retention")
    vault = VersionedTable(spark, work_dir / "vault", SCHEMAS["token_vault"])
    vault.append(_load_vault(spark, data_dir), "copy")
    history_tokens_df = unpivot_tokens(
        load_table(spark, data_dir, "ident_history"), [*DOMAINS, ACCOUNT_RULE.column]
    )
    referenced_df = union_batches(
        [load_table(spark, data_dir, "master_tokens"), history_tokens_df]
    )
    return archive_unused_entries(
        vault, referenced_df, cutoff, work_dir / "archive", RUN_TS
    )


def _load_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "token_vault")
