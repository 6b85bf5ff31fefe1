"""Queries over ``party_intake``, the records that still contain plaintext identifiers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import clean
from cloakroom.jobs.tables import tokenize_into, tokenize_mentions_into
from cloakroom.operators import audits
from cloakroom.operators.parties import match_parties
from cloakroom.operators.service_log import build_request_batches
from cloakroom.operators.sketches import service_load
from cloakroom.operators.tokenize import (
    TOKEN_SUFFIX,
    attach_provider_results,
    question,
    tokenize,
)
from cloakroom.plans.common import (
    DOMAINS,
    RULES,
    SSN_RULE,
    TEST_KEY,
    load_vault_provider,
)
from cloakroom.providers import CipherProvider, ServiceProvider, StandInService
from cloakroom.rules import TOKENIZE
from cloakroom.sources.tables import load_table
from cloakroom.storage import work_folder


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's identifiers and name for tokenization, using the three cleaning modes."""
    cleaning_modes = {"ssn": "int", "licence_no": "str", "full_name": "text"}
    cleaned_columns = [
        clean(F.col(column), mode).alias(column)
        for column, mode in cleaning_modes.items()
    ]
    return _load_intake(spark, data_dir).select("record_id", *cleaned_columns)


def cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions where different raw values normalize to the same value and therefore share a token."""
    return audits.find_cleaning_collisions(
        _load_intake(spark, data_dir), RULES, "record_id"
    )


def tokenize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records with both identifiers tokenized by the stub service."""
    provider = ServiceProvider(StandInService())
    return tokenize_into(
        _load_intake(spark, data_dir), RULES, provider, work_folder(spark, "tokenized")
    ).table


def tokenize_table_from_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records tokenized by vault lookup; ``unresolved`` counts the lookup misses."""
    target = work_folder(spark, "tokenized")
    provider = load_vault_provider(spark, data_dir)
    return tokenize_into(
        _load_intake(spark, data_dir), RULES, provider, target, misses_as="unresolved"
    ).table


def tokenize_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every SSN in the remarks with a token and count the replacements."""
    remarks_df = _load_intake(spark, data_dir).select("record_id", "remarks")
    provider = ServiceProvider(StandInService())
    target = work_folder(spark, "remarks")
    return tokenize_mentions_into(
        remarks_df, replace(SSN_RULE, column="remarks"), provider, target
    )


def tokenize_format_preserving(
    spark: SparkSession, data_dir: str, key: bytes = TEST_KEY, tweak: bytes = b"ssn"
) -> DataFrame:
    """Encrypt each nine-digit SSN to nine digits with FF1, without a service call or a shuffle."""
    encrypted_df = attach_provider_results(
        _load_intake(spark, data_dir),
        [SSN_RULE],
        CipherProvider(key, tweak),
        TOKENIZE,
        TOKEN_SUFFIX,
    )
    status = F.when(F.col("ssn_token").isNotNull(), "ok").when(
        question(SSN_RULE, TOKENIZE).isNull(), "blank"
    )
    return encrypted_df.select(
        "record_id", "ssn_token", status.otherwise("bad_format").alias("status")
    )


def encode_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batched JSON request bodies from the deduplicated, cleaned identifiers."""
    return build_request_batches(_load_intake(spark, data_dir), RULES, "record_id")


def estimate_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct value and service call counts for tokenization, per ``sent_at`` month and overall."""
    month = F.substring_index(F.col("sent_at").cast("date").cast("string"), "-", 2)
    return service_load(
        _load_intake(spark, data_dir), RULES, F.coalesce(month, F.lit("undated"))
    )


def round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identifiers per source system that pass cleaning, are tokenized and round-trip unchanged."""
    intake_df = _load_intake(spark, data_dir).fillna("unknown", "source")
    return audits.tokenization_funnel(
        intake_df, RULES, load_table(spark, data_dir, "token_vault"), "source"
    )


def match_intake_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record to a party using only tokens, and flag whether it agrees with the supplied ``party_id``."""
    intake_df = (
        _load_intake(spark, data_dir)
        .select("record_id", "party_id", *DOMAINS)
        .distinct()
    )
    tokenized_df = work_folder(spark, "tokenized").pin(
        tokenize(intake_df, RULES, load_vault_provider(spark, data_dir))
    )
    return match_parties(
        tokenized_df, load_table(spark, data_dir, "ident_history"), DOMAINS
    ).select(
        "record_id",
        "ssn_parties",
        F.col("licence_no_parties").alias("licence_parties"),
        "matched_party_id",
        (F.col("matched_party_id") == F.col("party_id")).alias("agrees"),
    )


def _load_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "party_intake")
