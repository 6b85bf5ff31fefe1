"""Queries over ``feed_specs`` and ``feed_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.jobs.classifier import train_column_classifier
from cloakroom.jobs.feeds import tokenize_feeds, transcode_files
from cloakroom.operators import feed_audits
from cloakroom.operators.charsets import detect_charsets
from cloakroom.operators.column_traits import extract_column_features
from cloakroom.operators.feeds import Feeds, profile_encodings
from cloakroom.plans.common import SSN_RULE, load_vault_provider
from cloakroom.providers import ServiceProvider, StandInService, TokenProvider
from cloakroom.sinks.tables import publish_table
from cloakroom.sources.tables import load_table
from cloakroom.storage import checkpoint, work_folder


def profile_feed_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as ASCII, UTF-8 or Windows-1252, with the supporting line counts."""
    return profile_encodings(load_table(spark, data_dir, "feed_lines"))


def detect_feed_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's most likely Unicode encoding or legacy code page, with a confidence score."""
    return detect_charsets(load_table(spark, data_dir, "feed_lines"))


def transcode_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every file as UTF-8 and return its decoded lines."""
    return transcode_files(
        load_table(spark, data_dir, "feed_lines"), work_folder(spark, "transcoded")
    )


def validate_feed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every rule to catch invalid column positions that would leave a sensitive field in plaintext."""
    return feed_audits.audit_rule_bindings(_load_feeds(spark, data_dir))


def find_malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines for senders to fix. Their raw bytes are quarantined and excluded from the result."""
    malformed = feed_audits.malformed_lines(_load_feeds(spark, data_dir))
    return publish_table(malformed, work_folder(spark, "malformed-lines")).drop(
        "raw_line"
    )


def blank_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and blank values per sensitive column. An entirely blank column needs no provider call."""
    return feed_audits.profile_blank_columns(_load_feeds(spark, data_dir))


def distinct_token_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned values that must be sent to the provider to tokenize all valid files."""
    return feed_audits.distinct_requests(_load_feeds(spark, data_dir))


def scan_feeds_for_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that contain an SSN from the vault but have no rule, and so would pass through in plaintext."""
    known_ssns = load_table(spark, data_dir, "token_vault").filter(
        F.col("tokengroup") == SSN_RULE.tokengroup
    )
    return feed_audits.find_leaks(
        _load_feeds(spark, data_dir), known_ssns.select("original_value")
    )


def learn_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every third file, train on the other files' rules, and predict each held-out column's token group."""
    features = checkpoint(extract_column_features(_load_feeds(spark, data_dir)))
    is_holdout = F.col("file_id") % 3 == 0
    model = train_column_classifier(
        features.filter(~is_holdout), work_folder(spark, "column-model")
    )
    return model.transform(features.filter(is_holdout)).select(
        "file_id", "col_position", "label", "predicted"
    )


def tokenize_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all valid files with the stand-in service, publish them, and return the published lines."""
    return _tokenize_and_publish(spark, data_dir, ServiceProvider(StandInService()))


def tokenize_feeds_from_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and publish all valid files using the vault. Values missing from the vault become empty fields."""
    return _tokenize_and_publish(spark, data_dir, load_vault_provider(spark, data_dir))


def _tokenize_and_publish(
    spark: SparkSession, data_dir: str, provider: TokenProvider
) -> DataFrame:
    return tokenize_feeds(
        _load_feeds(spark, data_dir),
        work_folder(spark, "protected"),
        provider,
        keep_lines=True,
    ).lines


def _load_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.measure(
        load_table(spark, data_dir, "feed_specs"),
        load_table(spark, data_dir, "feed_lines"),
    )
