"""Tests for export files and exactly-once delivery. Tokens and corrupt files are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from cloakroom.jobs.deliveries import rebuild_deliveries, split_writable_pairs
from cloakroom.plans.common import RULES
from cloakroom.providers import VaultProvider
from cloakroom.sources.deliveries import InvalidDeliveryError, read_delivery
from cloakroom.sources.tables import SCHEMAS
from cloakroom.storage import Location
from tests.support import row_multiset, content, write_landing_files, table

MONDAY = datetime(2026, 1, 5, 2)
TUESDAY = datetime(2026, 1, 6, 2)
HEADER = "actual_data\x01tokenised_data\n"
ENTRIES = [
    ("ssn", "z", "1"),
    ("ssn", "y", " 2 "),
    ("ssn", "x", '"3'),
    ("ssn", "bad", "a\nb"),
    ("licence_no", "z", ""),
]


def source(spark, *token_pairs):
    return table(
        spark,
        "id int, ssn string, licence_no string",
        [(row_id, *pair) for row_id, pair in enumerate(token_pairs)],
    )


def vault(spark, entries):
    return VaultProvider(
        table(spark, "tokengroup string, token string, original_value string", entries)
    )


def write_and_read_delivery(spark, folder: Path, text: str, records: int):
    write_landing_files(
        folder,
        {
            "pairs": text.encode(),
            "trigger": f"filename,records\npairs,{records}\n".encode(),
        },
    )
    return read_delivery(Location(spark, folder / "trigger"))


@pytest.mark.parametrize(
    "text", [HEADER, HEADER + "a\x01b\n" * 2, HEADER + "a\n", "a\x01b\n" * 2]
)
def test_rejects_delivery_inconsistent_with_trigger_file(spark, tmp_path, text):
    with pytest.raises(InvalidDeliveryError):
        write_and_read_delivery(spark, tmp_path, text, records=1)


def test_preserves_data_row_identical_to_header(spark, tmp_path):
    assert write_and_read_delivery(
        spark, tmp_path, HEADER * 2, records=1
    ).collect() == [("actual_data", "tokenised_data")]


def test_rebuilt_trigger_counts_match_written_records(spark, tmp_path):
    ledger_rows = [
        ("ssn", "z", 1),
        ("ssn", "z", 1),
        ("ssn", "bad", 1),
        ("ssn", "gone", 1),
        ("ssn", "y", 3),
    ]
    runs = table(spark, SCHEMAS["export_runs"], [(1, MONDAY, 4), (2, TUESDAY, 9)])
    output_dir = tmp_path / "out"
    rebuild_deliveries(
        table(spark, SCHEMAS["token_ledger"], ledger_rows),
        runs,
        RULES,
        vault(spark, ENTRIES),
        output_dir,
    )
    assert {
        str(path.relative_to(output_dir)): content(path)
        for path in output_dir.glob("run-*/[a-z]*")
    } == {
        "run-1/detoken_20260105.csv.tkn": HEADER + "1\x01z\n",
        "run-1/trigger_20260105.end": "filename,records\ndetoken_20260105.csv.tkn,1\n",
        "run-2/detoken_20260106.csv.tkn": HEADER,
        "run-2/trigger_20260106.end": "filename,records\ndetoken_20260106.csv.tkn,0\n",
    }
    not_rebuilt = spark.read.parquet(str(output_dir / "not_rebuilt"))
    assert row_multiset(not_rebuilt) == row_multiset(
        [("ssn", "bad", 1, "unwritable"), ("ssn", "gone", 1, "unresolved")]
    )


def test_each_pair_is_written_or_quarantined(spark, tmp_path):
    source_df = source(spark, ("y", None), ("bad", None))
    quarantine_df = split_writable_pairs(
        source_df, RULES, vault(spark, ENTRIES), tmp_path / "out"
    )
    assert content(tmp_path / "out/writable") == " 2 \x01y\n"
    assert quarantine_df.select("tokenised_data", "actual_data").collect() == [
        ("bad", "a\nb")
    ]


def make_changes_df(spark, **day_by_token):
    rows = [
        (row_id, token, None, datetime(2026, 1, day))
        for row_id, (token, day) in enumerate(day_by_token.items())
    ]
    return table(
        spark, "id int, ssn string, licence_no string, changed timestamp_ntz", rows
    )
