"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from cloakroom.operators.tables import filter_date_range
from cloakroom.plans import (
    feeds,
    history,
    intake,
    ledger,
    reconciliation,
    service,
    vault,
)
from cloakroom.plans.common import RUN_TS
from cloakroom.session import session_settings
from cloakroom.sources.tables import load_table
from tests.support import plan

EXPECTED_SHUFFLES = {
    intake.clean_identifiers: 0,
    intake.tokenize_format_preserving: 0,
    ledger.rows_missed_by_run_windows: 0,
    feeds.profile_feed_encodings: 1,
    history.first_row_per_token_pair: 1,
    ledger.ledger_symmetric_difference: 1,
    service.service_batch_outcomes: 1,
    vault.search_vault_tokens: 1,
    reconciliation.reconcile_column_stats: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=lambda query: query.__name__)
def test_shuffle_count(spark, sample, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(query(spark, sample.folder))
    assert plan_text.count("Exchange hashpartitioning") == EXPECTED_SHUFFLES[query]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


def test_scan_prunes_unused_columns(spark, sample):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)]",
        plan(intake.tokenize_format_preserving(spark, sample.folder)),
    )
    assert re.findall(r"(\w+)#", scanned_columns) == ["record_id", "ssn"]


def test_date_range_filter_is_pushed_down(spark, sample):
    df = filter_date_range(
        load_table(spark, sample.folder, "ident_history"), "updated_at", None, RUN_TS
    )
    assert "LessThanOrEqual(updated_at" in plan(df)


def test_each_json_body_is_parsed_once(spark, sample):
    assert (
        plan(service.pair_service_responses(spark, sample.folder)).count("from_json(")
        == 2
    )
