"""Tests that jobs modifying a vault are idempotent. All tokens, values and keys are synthetic."""

from datetime import datetime

import pytest

from cloakroom.jobs.vault import (
    TokenCollisionError,
    issue_tokens,
    repair_vault,
    archive_unused_entries,
)
from cloakroom.operators.service_log import extract_vault_entries
from cloakroom.operators.vault import merge_provider_results
from cloakroom.plans.common import RUN_TS, SSN_RULE
from cloakroom.plans.vault import DICTIONARY_SCHEMA
from cloakroom.providers import ServiceProvider
from cloakroom.sinks.tables import VersionedTable
from cloakroom.sources.tables import SCHEMAS, load_table
from tests.support import STAND_IN_PROVIDER, RecordingService, row_multiset, table

SCHEMA = "tokengroup string, token string, original_value string, source string, load_date timestamp_ntz"
EXISTING_ENTRY = ("ssn", "9", "1", "old", None)


@pytest.fixture
def vault(spark, tmp_path):
    vault_table = VersionedTable(spark, tmp_path / "vault", SCHEMA)
    vault_table.append(table(spark, SCHEMA, [EXISTING_ENTRY]), "start")
    return vault_table


def test_issue_tokens_requests_only_missing_values_once(spark, vault, tmp_path):
    service = RecordingService(tmp_path / "calls")
    input_df = table(spark, "ssn string", [("1",), ("3",), ("-3",), (None,)])
    first_run, second_run = (
        issue_tokens(
            input_df, [SSN_RULE], vault, ServiceProvider(service), "new", RUN_TS
        )
        for _ in range(2)
    )
    assert row_multiset(first_run) == row_multiset(
        [("ssn", "1", "9", None), ("ssn", "3", None, "1")]
    )
    assert row_multiset(second_run) == row_multiset(
        [("ssn", "1", "9", None), ("ssn", "3", "1", None)]
    )
    assert row_multiset(vault.read()) == row_multiset(
        [EXISTING_ENTRY, ("ssn", "1", "3", "new", RUN_TS)]
    )
    assert service.asked("data") == ["3"]


@pytest.mark.parametrize(
    "value", ["2", "x"], ids=["token in use", "token equals value"]
)
def test_token_collision_aborts_entire_insert(spark, vault, value):
    with pytest.raises(TokenCollisionError):
        issue_tokens(
            table(spark, "ssn string", [(value,), ("3",)]),
            [SSN_RULE],
            vault,
            STAND_IN_PROVIDER,
            "new",
            RUN_TS,
        )
    assert vault.read().collect() == [EXISTING_ENTRY]


def test_repair_vault_is_idempotent(spark, awkward, tmp_path):
    master_df, vault_df = (
        load_table(spark, awkward.folder, name)
        for name in ("master_tokens", "token_vault")
    )
    target = VersionedTable(spark, tmp_path / "vault", SCHEMAS["token_vault"])
    attributes = ["issuer", "created_on"]
    first_run = repair_vault(master_df, vault_df, target, tmp_path, attributes, RUN_TS)
    second_run = repair_vault(
        master_df, target.read(), target, tmp_path, attributes, RUN_TS.replace(day=2)
    )
    assert {row.action for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert row_multiset(second_run) == row_multiset(
        (*row[:-1], "unchanged") for row in first_run.collect()
    )
    conflicting_keys = awkward.sql(
        "SELECT tokengroup, token FROM (SELECT DISTINCT * FROM master_tokens WHERE COLUMNS(*) IS NOT NULL) "
        "GROUP BY ALL HAVING count(*) > 1"
    )
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "skipped_20260101020000"))
    ) == row_multiset(conflicting_keys)


def test_merge_provider_results_is_idempotent(spark, awkward, tmp_path):
    entries_df = extract_vault_entries(
        load_table(spark, awkward.folder, "service_calls")
    )
    dictionary = VersionedTable(spark, tmp_path, DICTIONARY_SCHEMA)
    dictionary.merge(
        merge_provider_results(
            load_table(spark, awkward.folder, "token_vault"), entries_df
        ),
        "first",
    )
    rows_before = row_multiset(dictionary.read())
    second_run = dictionary.merge(
        merge_provider_results(dictionary.read(), entries_df), "second"
    )
    assert row_multiset(dictionary.read()) == rows_before and {
        row.action for row in second_run.collect()
    } == {"unchanged"}


def test_archiving_retains_entries_reachable_from_used_or_recent_tokens(
    spark, tmp_path
):
    old_ts = datetime(2020, 1, 1)
    cutoff = datetime(2025, 1, 1)
    edges = [(f"t{depth}", f"t{depth + 1}") for depth in range(40)] + [
        ("t20", "branch"),
        ("branch", "x"),
        ("a", "t9"),
    ]
    edges += [("loop", "pool"), ("pool", "loop"), (None, "loop"), ("kept", None)]
    rows = [("ssn", token, value, None, old_ts) for token, value in edges] + [
        ("ssn", "new", "kept", None, cutoff)
    ]
    vault = VersionedTable(spark, tmp_path / "vault", SCHEMA)
    used_tokens_df = table(spark, "token string", [("t0",), (None,)])
    vault.append(table(spark, SCHEMA, rows), "loaded")

    states = archive_unused_entries(
        vault, used_tokens_df, cutoff, tmp_path / "archive", RUN_TS
    ).collect()
    expected_states = {
        "t0": "used",
        "new": "recent",
        "a": "retired",
        "loop": "retired",
        "pool": "retired",
    }
    assert {
        row.token: row.state for row in states if row.state != "chained"
    } == expected_states
    archived_df = spark.read.parquet(str(tmp_path / "archive/20260101020000/rows"))
    assert archived_df.count() == 3 and row_multiset(archived_df) + row_multiset(
        vault.read()
    ) == row_multiset(rows)
