"""Shared configuration and loaders for the standard tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cloakroom.providers import VaultProvider
from cloakroom.rules import Rule
from cloakroom.sources.tables import load_table

SSN_RULE = Rule("ssn", tokengroup="ssn", tokentemplate="digits", dtype="int")
LICENCE_RULE = Rule(
    "licence_no", tokengroup="licence_no", tokentemplate="ascii20", dtype="str"
)
ACCOUNT_RULE = Rule("account_no", tokengroup="account_no", tokentemplate="digits12")

RULES = (SSN_RULE, LICENCE_RULE)
DOMAINS = tuple(rule.column for rule in RULES)

# Timestamp of the first run after the year covered by the tables.
RUN_TS = datetime(2026, 1, 1, 2)

# Publicly known test key (bytes 0x00 to 0x0F). Tokens generated with it are not secure.
TEST_KEY = bytes(range(16))


def load_ledger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the token ledger and the history of completed export runs."""
    return load_table(spark, data_dir, "token_ledger"), load_table(
        spark, data_dir, "export_runs"
    )


def load_vault_provider(spark: SparkSession, data_dir: str) -> VaultProvider:
    return VaultProvider(load_table(spark, data_dir, "token_vault"))
