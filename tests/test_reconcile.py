"""Test reconciliation reports and state. All tokens and values are synthetic."""

from datetime import date, datetime

import pytest

from cloakroom.jobs.promotion import BatchReconciliation
from cloakroom.jobs.summaries import update_overlap
from cloakroom.operators.reconcile import TableComparison
from tests.support import content, table

RUN_TS = datetime(2026, 1, 5, 2, 3, 4)


def test_identical_tables_with_duplicate_keys_are_not_comparable(spark):
    df = table(spark, "token string, issuer string", [("a", "x"), ("a", "y")])
    assert TableComparison(df, df).comparability().collect() == [
        (2, 2, 1, 1, "repeated_keys")
    ]


def test_incremental_loads_merge_into_stored_sketches(spark, tmp_path):
    def make_batch(*tokens):
        return table(
            spark, "tokengroup string, token string", [("g", token) for token in tokens]
        )

    assert update_overlap(
        make_batch("a", ""), make_batch(), tmp_path, "first"
    ).collect() == [("g", 2, 0, 2, 0)]
    assert update_overlap(
        make_batch("a"), make_batch("", "b"), tmp_path, "second"
    ).collect() == [("g", 2, 2, 3, 1)]


def test_rows_stay_pending_until_matched_and_are_compared_once(spark, tmp_path):
    def make_batch(month, *rows):
        dated_rows = [(*row, "clear", date(2025, month, 1)) for row in rows]
        return table(
            spark,
            "token string, issuer string, original_value string, batch date",
            dated_rows,
        )

    state = BatchReconciliation(
        spark, tmp_path, make_batch(1).select("token", "issuer").schema
    )
    state.add(make_batch(1, "ax", "bx", "dx"), make_batch(1, "ax", "cx", "cy"), RUN_TS)
    for _ in ("run", "repeat"):
        state.add(make_batch(2, "ay", "cx"), make_batch(2, "by"), RUN_TS.replace(day=6))
    assert sorted(row[:5] for row in state.paired.read().collect()) == [
        ("a", date(2025, 1, 1), "none", "equal", None),
        ("b", date(2025, 2, 1), "master", "different", "issuer"),
        ("c", date(2025, 2, 1), "vault", "ambiguous", None),
    ]
    assert state.mismatches.read().collect() == [("b", "y", "x", "issuer")]
    assert sorted(state.column_stats().collect()) == [("issuer", 1, 1), ("token", 2, 0)]
    assert content(tmp_path / "master_only_20260106020304.csv") == "token,issuer\nd,x\n"
    assert "clear" not in str(state.pending.read().collect())
