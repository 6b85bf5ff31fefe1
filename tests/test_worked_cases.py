"""Tests for audit queries on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from cloakroom.plans import feeds, ledger, reconciliation, service, vault
from cloakroom.session import local_table, session_settings
from cloakroom.sources.tables import SCHEMAS
from tests.support import row_multiset, feed_specs

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
ATTRIBUTES = {
    "tokengroup": "ssn",
    "issuer": "x",
    "status": "active",
    "created_on": date(2025, 1, 1),
    "revision": 1,
}


@pytest.fixture
def given(spark, tmp_path):
    """Write a standard table from a subset of its columns, filling the rest from ``defaults`` or with nulls."""

    def write_table(table_name, columns, *rows, **defaults):
        null_row = dict.fromkeys(StructType.fromDDL(SCHEMAS[table_name]).names)
        full_rows = [
            null_row | defaults | dict(zip(columns.split(), row, strict=True))
            for row in rows
        ]
        local_table(spark, full_rows, SCHEMAS[table_name]).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )

    return write_table


@pytest.fixture
def result(spark, tmp_path):
    """Run a query on the tables written so far, with ``tmp_path`` as the shared checkpoint directory."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            yield lambda query: row_multiset(query(spark, str(tmp_path)))


def make_request_body(*values):
    return json.dumps([{"data": value, "tokengroup": "ssn"} for value in values])


def make_response_body(*tokens):
    return json.dumps(
        [
            {"status": "ok", "token": token} if token else {"status": "error"}
            for token in tokens
        ]
    )


def test_incomplete_response_is_quarantined_instead_of_paired(
    spark, tmp_path, given, result
):
    calls = [
        (1, make_request_body("a", "b"), make_response_body("B")),
        (2, make_request_body("c", "d"), make_response_body("C", "D")),
    ]
    given(
        "service_calls",
        "call_id request_body response_body",
        *calls,
        direction="tokenize",
        http_status=200,
    )
    assert [pair[0] for pair in result(service.pair_service_responses)] == [2, 2]
    assert spark.read.parquet(str(tmp_path / "garbled-calls-*")).select(
        "call_id"
    ).collect() == [(1,)]


def test_malformed_lines_are_quarantined_byte_for_byte(spark, tmp_path, given, result):
    feed_specs(spark, "a").write.parquet(str(tmp_path / "feed_specs.parquet"))
    lines = [(1, b"a|1"), (2, b"\xe9|2|3\r"), (5, b"short"), (7, b"\x01|4")]
    given("feed_lines", "line_no raw_line", *lines, file_id=0)
    expected = [
        (0, 2, 3, 2, "too_wide"),
        (0, 5, 1, 2, "short"),
        (0, 7, 2, 2, "control_character"),
    ]
    assert result(feeds.find_malformed_feed_lines) == row_multiset(expected)
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "malformed-lines-*")).select(
            "line_no", "raw_line"
        )
    ) == row_multiset(lines[1:])


def test_leak_scan_flags_known_ssns_outside_rule_fields(spark, tmp_path, given, result):
    feed_specs(spark, "a").write.parquet(str(tmp_path / "feed_specs.parquet"))
    lines = [
        (3, b"1111111110|111111111"),
        (4, b"111-11-1111 or 222222222|x"),
        (9, b"no 111111111|x|333333333"),
    ]
    given("feed_lines", "line_no raw_line", *lines, file_id=0)
    vault_rows = [
        ("ssn", "111111111"),
        ("ssn", "222222222"),
        ("account_no", "333333333"),
    ]
    given("token_vault", "tokengroup original_value", *vault_rows)
    assert result(feeds.scan_feeds_for_leaks) == row_multiset([(0, 1, 2, 2, 4)])


def test_runs_are_audited_in_timestamp_order(given, result):
    given(
        "export_runs",
        "run_id run_ts records",
        (1, FEBRUARY, 3),
        (2, JANUARY, 5),
        (4, FEBRUARY, 0),
    )
    given(
        "token_ledger",
        "run_id token",
        (2, "a"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (3, "b"),
        domain="ssn",
    )
    assert result(ledger.audit_ledger_runs) == row_multiset(
        [
            (1, FEBRUARY, 3, 3, 1, "ok", False),
            (2, JANUARY, 5, 1, 0, "count_mismatch", False),
            (3, None, None, 1, 0, "unfinished", False),
            (4, FEBRUARY, 0, 0, 0, "ok", True),
        ]
    )


def test_row_on_run_boundary_falls_in_both_windows(crowded, given, result):
    given("export_runs", "run_id run_ts", (1, FEBRUARY), (2, MARCH))
    rows = [
        (1, JANUARY, FEBRUARY),
        (2, JANUARY, MARCH),
        (3, FEBRUARY, MARCH),
        (4, FEBRUARY, MARCH.replace(day=2)),
    ]
    rows += [(5, None, JANUARY), (6, datetime(2027, 1, 1), JANUARY)]
    given("ident_history", "hist_id updated_at loaded_at", *rows, party_id=9)
    expected = [
        (2, 9, "late", FEBRUARY),
        (4, 9, "late", FEBRUARY),
        (5, 9, "no_time", None),
    ]
    assert result(ledger.rows_missed_by_run_windows) == row_multiset(expected)


def test_each_source_is_reconciled_independently(given, result):
    given(
        "master_tokens",
        "token issuer",
        ("a", "x"),
        ("b", "x"),
        ("c", "x"),
        ("d", None),
        **ATTRIBUTES,
    )
    vault_rows = [
        ("p", "a"),
        ("p", "a"),
        ("p", "b"),
        ("p", "d"),
        ("q", "b"),
        ("r", None),
        (None, "a"),
    ]
    given("token_vault", "source token", *vault_rows)
    expected = [("p", 3, 2, 1, 1, 1), ("q", 1, 1, 0, 2, 0), ("r", 0, 0, 0, 3, 0)]
    assert result(reconciliation.reconcile_by_source) == row_multiset(expected)


def test_match_stats_accumulate_across_months(given, result):
    given("master_tokens", "token", "a", "b", **ATTRIBUTES)
    vault_rows = [
        ("a", "x", JANUARY),
        ("b", None, JANUARY),
        ("a", "y", MARCH),
        ("b", "x", MARCH),
        ("b", "y", MARCH),
    ]
    given(
        "token_vault",
        "token issuer load_date",
        *vault_rows,
        ("a", "z", None),
        ("c", "x", FEBRUARY),
        **ATTRIBUTES,
    )
    stats = result(reconciliation.merge_batch_match_stats)
    assert len(stats) == 12
    assert sorted(row for row in stats if row[1] in ("issuer", "status")) == [
        (JANUARY.date(), "issuer", 1, 1, 1, 1),
        (JANUARY.date(), "status", 2, 0, 2, 0),
        (MARCH.date(), "issuer", 0, 1, 1, 2),
        (MARCH.date(), "status", 1, 0, 3, 0),
    ]


def test_last_attempt_determines_batch_outcome(given, result):
    calls = [
        (9, 1, 1, 401, None),
        (2, 1, 2, 200, make_response_body("A")),
        (3, 2, 1, 200, make_response_body(None)),
    ]
    calls += [
        (4, 3, 1, 200, "[]"),
        (5, 4, 1, 401, None),
        (6, 5, 1, None, None),
        (7, 6, 1, 503, "<html>"),
    ]
    given(
        "service_calls",
        "call_id batch_id attempt http_status response_body",
        *calls,
        request_body=make_request_body("a"),
    )
    assert result(service.service_batch_outcomes) == row_multiset(
        [
            (1, 2, 2, True, "answered_on_retry"),
            (2, 1, 3, False, "answered"),
            (3, 1, 4, False, "bad_response"),
            (4, 1, 5, False, "unauthorized"),
            (5, 1, 6, False, "timeout"),
            (6, 1, 7, False, "http_error"),
        ]
    )


def test_only_values_without_successful_response_are_requeued(given, result):
    calls = [
        (
            1,
            JANUARY,
            make_request_body("a", "b", "b"),
            make_response_body("A", None, None),
        )
    ]
    calls += [
        (
            2,
            FEBRUARY,
            make_request_body("a", "b", "c", None),
            make_response_body("A", "B"),
        ),
        (3, MARCH, '[{"data": "d"', "[]"),
    ]
    given(
        "service_calls",
        "call_id sent_at request_body response_body",
        *calls,
        direction="tokenize",
        http_status=200,
    )
    expected = [
        ("tokenize", "ssn", "b", 2, FEBRUARY),
        ("tokenize", "ssn", "c", 1, FEBRUARY),
    ]
    assert result(service.requeue_unanswered_values) == row_multiset(expected)


def test_conflicts_are_scoped_to_token_group(given, result):
    given(
        "token_vault",
        "tokengroup token original_value",
        "ga1",
        "ga2",
        "gb2",
        "gc3",
        "gc4",
        "gd5",
        "gd5",
        "hd1",
    )
    expected = [
        ("g", "a", 2, 2, "both"),
        ("g", "b", 1, 2, "many_tokens"),
        ("g", "c", 2, 1, "many_values"),
    ]
    assert result(vault.vault_conflicts) == row_multiset(expected)
