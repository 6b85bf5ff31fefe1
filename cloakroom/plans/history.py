"""Queries over ``ident_history``, which holds every version of each party's tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import month_start
from cloakroom.jobs.tables import detokenize_into, repair_untokenized, retokenize_into
from cloakroom.operators import sketches
from cloakroom.operators.audits import detokenize_coverage
from cloakroom.operators.ordering import page
from cloakroom.operators.parties import link_parties
from cloakroom.operators.tables import first_per_key
from cloakroom.operators.tokenize import detokenize
from cloakroom.plans.common import (
    ACCOUNT_RULE,
    DOMAINS,
    RULES,
    SSN_RULE,
    TEST_KEY,
    load_vault_provider,
)
from cloakroom.providers import CipherProvider, ServiceProvider, StandInService
from cloakroom.sources.tables import load_table
from cloakroom.storage import work_folder


def detokenize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vault's plaintext value for each token, in both string and integer token columns."""
    tokens = _load_history(spark, data_dir).select(
        "hist_id", *DOMAINS, ACCOUNT_RULE.column
    )
    return detokenize(
        tokens, [*RULES, ACCOUNT_RULE], load_vault_provider(spark, data_dir)
    )


def detokenize_via_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detokenize with a stand-in service that rejects some tokens. The run reports each column's coverage."""
    tokens = _load_history(spark, data_dir).select("hist_id", *DOMAINS)
    provider = ServiceProvider(StandInService(strict=True))
    return detokenize_into(
        tokens, RULES, provider, work_folder(spark, "detokenized")
    ).table


def detokenize_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the vault has a plaintext value for every token, per column and load month."""
    history = _load_history(spark, data_dir).withColumn(
        "load_month", month_start(F.col("loaded_at"))
    )
    return detokenize_coverage(
        history, RULES, load_vault_provider(spark, data_dir), "load_month"
    )


def retokenize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history from vault tokens to stand-in service tokens; ``lost`` counts those that fail to migrate."""
    old_provider = load_vault_provider(spark, data_dir)
    new_provider = ServiceProvider(StandInService())
    result = retokenize_into(
        _load_history(spark, data_dir),
        RULES,
        old_provider,
        new_provider,
        work_folder(spark, "retokenized"),
    )
    return result.table.select("hist_id", "party_id", *DOMAINS, "lost")


def rotate_cipher_key(
    spark: SparkSession,
    data_dir: str,
    old_key: bytes = TEST_KEY,
    new_key: bytes = TEST_KEY[::-1],
) -> DataFrame:
    """Re-encrypt the history's SSN tokens under a new FF1 key; ``lost`` marks those that are not nine digits."""
    old_provider, new_provider = (
        CipherProvider(key, SSN_RULE.tokengroup.encode()) for key in (old_key, new_key)
    )
    result = retokenize_into(
        _load_history(spark, data_dir),
        [SSN_RULE],
        old_provider,
        new_provider,
        work_folder(spark, "rotated"),
    )
    return result.table.select("hist_id", "party_id", "ssn", "lost")


def find_untokenized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history with leftover plaintext identifiers tokenized, and return those replacements."""
    vault = load_table(spark, data_dir, "token_vault")
    repairs = repair_untokenized(
        _load_history(spark, data_dir),
        RULES,
        vault,
        work_folder(spark, "repaired-history"),
    )
    return repairs.select("hist_id", "domain", "party_id", "token")


def first_row_per_token_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history on its two token columns, keeping the earliest row for each pair."""
    return first_per_key(
        _load_history_versions(spark, data_dir), DOMAINS, ["updated_at", "hist_id"]
    )


def history_page(
    spark: SparkSession, data_dir: str, offset: int = 500, size: int = 100_000
) -> DataFrame:
    """Return one page of the history, ordered by update time, party and row ID."""
    return page(
        _load_history_versions(spark, data_dir),
        ["updated_at", "party_id", "hist_id"],
        offset,
        size,
    )


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that make up at least 0.05% of their column. These usually represent placeholder identifiers."""
    frequent = sketches.find_frequent_tokens(
        _load_history(spark, data_dir), DOMAINS, one_in=2000
    )
    return frequent.withColumnRenamed("rows", "row_estimate")


def link_parties_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parties that share tokens, directly or transitively, to identify likely duplicates."""
    return link_parties(_load_history(spark, data_dir), DOMAINS)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ident_history")


def _load_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_history(spark, data_dir).select(
        "hist_id", "party_id", "updated_at", *DOMAINS
    )
