"""Schemas and a loader for the standard tables, each stored as ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloakroom.storage import AnyPath, Location

_TOKEN_ATTRIBUTES = "token string, tokengroup string, issuer string, status string, created_on date, revision int"
_FILE_SPEC = (
    "file_id bigint, filename string, input_path string, output_path string, delimiter string, "
    "col_position array<int>, tokengroup array<string>, tokentemplate array<string>, dtype array<string>"
)

SCHEMAS = {
    "feed_specs": _FILE_SPEC,
    "feed_lines": "file_id bigint, line_no bigint, raw_line binary",
    "branch_specs": _FILE_SPEC,
    "branch_blocks": "file_id bigint, block_no bigint, raw_bytes binary",
    "party_intake": (
        "record_id bigint, party_id bigint, source string, sent_at timestamp_ntz, full_name string, "
        "ssn string, licence_no string, remarks string"
    ),
    "ident_history": (
        "hist_id bigint, party_id bigint, source string, updated_at timestamp_ntz, loaded_at timestamp_ntz, "
        "ssn string, licence_no string, account_no bigint"
    ),
    "master_tokens": _TOKEN_ATTRIBUTES,
    "token_vault": f"{_TOKEN_ATTRIBUTES}, load_date timestamp_ntz, source string, original_value string",
    "token_ledger": "domain string, token string, run_id bigint",
    "export_runs": "run_id bigint, run_ts timestamp_ntz, records bigint",
    "service_calls": (
        "call_id bigint, batch_id bigint, attempt int, direction string, sent_at timestamp_ntz, latency_ms int, "
        "http_status int, request_body string, response_body string"
    ),
}


def load_table(
    spark: SparkSession, data_dir: AnyPath, name: str, *, as_stored: bool = False
) -> DataFrame:
    """Load a standard table with its declared schema, or infer the schema from its files if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    return reader.parquet((Location(spark, data_dir) / f"{name}.parquet").literal)
