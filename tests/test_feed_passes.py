"""Scan counts for the jobs that process landed files. All files, including the corrupt ones, are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cloakroom.jobs.feeds import (
    REPORT_SCHEMA,
    open_landed_files,
    tokenize_feeds,
    tokenize_landed_files,
)
from cloakroom.operators.feeds import Feeds
from cloakroom.session import TASK_ROWS_KEY, session_settings
from cloakroom.sinks.tables import VersionedTable
from cloakroom.sources.tables import SCHEMAS
from cloakroom.storage import Location
from cloakroom.streaming.feeds import watch_landing
from cloakroom.streaming.runner import StreamRunner
from tests.support import (
    STAND_IN_PROVIDER,
    row_multiset,
    content,
    with_scan_counter,
    get_failed_statuses,
    feed_specs,
    write_landing_files,
    plan,
    table,
)

GREEK = "Ελένη Παπαδάκη, η αίτηση παραλήφθηκε και περιμένει έλεγχο|1"
JAPANESE = "山田花子、申請を受け付けました。ただいま確認しています|1"
STAND_IN_DIGITS = str.maketrans("0123456789", "7391508264")


@pytest.fixture
def stored(monkeypatch):
    """Return a function that looks up materialized tables by column, yielding each one's plan and rows-read counter."""
    original_pin = Location.pin
    materialized = defaultdict(list)

    def pin_with_counter(folder, df):
        counted_df, rows_read = with_scan_counter(original_pin(folder, df))
        materialized[frozenset(df.columns)].append((plan(df), rows_read))
        return counted_df

    monkeypatch.setattr(Location, "pin", pin_with_counter)
    return lambda *columns: [
        entry
        for names, entries in materialized.items()
        if names >= {*columns}
        for entry in entries
    ]


@pytest.fixture
def tokenizing_plans(monkeypatch):
    original_tokenized, plans = Feeds.tokenized, []

    def capture_plan(*args):
        df = original_tokenized(*args)
        plans.append(plan(df))
        return df

    monkeypatch.setattr(Feeds, "tokenized", capture_plan)
    return plans


def test_charset_detection_scans_lines_three_times_and_transcodes_once(
    spark, tmp_path, stored
):
    charsets = ["cp1253", "utf-16-be", "utf-8"]
    write_landing_files(
        tmp_path / "in", {name: f"{GREEK}\n".encode(name) * 10 for name in charsets}
    )
    specs = feed_specs(spark, charsets).withColumn("encoding", F.lit("detect"))
    feeds = open_landed_files(
        specs, tmp_path / "in", Location(spark, tmp_path / "scratch"), skip_empty=True
    )
    assert row_multiset(feeds.lines.select("raw_line")) == {(GREEK.encode(),): 30}

    [(_, rows_read)], [(transcode_plan, _)] = stored("line_no", "raw_line"), stored(
        "offset", "raw_line"
    )
    assert rows_read.value == 3 * 30
    assert transcode_plan.count("UTF-16BE") == 1


@pytest.mark.parametrize("many_files", [False, True])
def test_only_detected_code_pages_fall_back_to_windows_1252(
    spark, tmp_path, request, many_files
):
    if many_files:
        request.getfixturevalue("crowded")
    greek = f"{GREEK}\r\n\n".encode("cp1253") * 3
    files = {
        "greek": greek,
        "unassigned": greek + b"\xd2|2",
        "cut": f"{JAPANESE}\n".encode("shift_jis") * 3 + b"x|\x82",
        "mostly_utf8": f"\N{BYTE ORDER MARK}{GREEK}\n{GREEK}\n".encode() + b"caf\xe9|2",
        "surrogate": "a|1\n\ud800|2".encode("utf-16-le", "surrogatepass"),
        "declared": greek + b"\xd2|2",
        "no_bytes": b"",
    }
    write_landing_files(tmp_path / "in", files)
    encoding = F.when(F.col("filename") == "declared", "cp1253").otherwise("detect")
    specs = feed_specs(spark, [*files, "absent", None]).withColumn("encoding", encoding)
    feeds = open_landed_files(
        specs, tmp_path / "in", Location(spark, tmp_path / "scratch"), skip_empty=True
    )

    assert row_multiset(
        feeds.layout.select(
            "filename", "status", "rows_in", "charset", F.col("confidence") > 0
        )
    ) == row_multiset(
        [
            ("greek", "ok", 3, "windows-1253", True),
            ("unassigned", "ok", 4, "windows-1252", False),
            ("cut", "ok", 4, "windows-1252", False),
            ("mostly_utf8", "ok", 3, "windows-1252", False),
            ("surrogate", "undecodable", 1, "utf-16le", True),
            ("declared", "undecodable", 3, "cp1253", None),
            ("no_bytes", "missing", 0, None, None),
            ("absent", "missing", 0, None, None),
            (None, "bad_path", 0, None, None),
        ]
    )
    lines = [
        line.raw_line for line in sorted(feeds.lines.filter("file_id <= 1").collect())
    ]
    assert lines == [f"{GREEK}\r".encode()] * 3 + [
        f"{GREEK}\r".encode("cp1253")
    ] * 3 + [b"\xd2|2"]


def test_values_are_looked_up_once_and_skewed_key_is_salted(
    spark, tmp_path, stored, tokenizing_plans
):
    values = [str(i if i % 3 else 0) for i in range(300)]
    write_landing_files(
        tmp_path / "in",
        {"a": "".join(f"{i}|{value}\n" for i, value in enumerate(values)).encode()},
    )
    with session_settings(spark, {TASK_ROWS_KEY: "50"}):
        tokenize_landed_files(
            feed_specs(spark, "a"), tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER
        )

    tokens = [value[::-1].translate(STAND_IN_DIGITS) for value in values]
    assert content(tmp_path / "out/a") == "".join(
        f"{i}\x01{token}\n" for i, token in enumerate(tokens)
    )
    # Sensitive values are scanned twice (token request and lookup); the rest of each line is scanned once.
    [(_, rows_read)] = stored("stretches", "sensitive")
    assert rows_read.value == 3 * 300
    assert "_salt" in tokenizing_plans[0]
    part_line_counts = [
        content(part).count("\n") for part in tmp_path.glob("out/a/part-*")
    ]
    assert (
        len(part_line_counts) > 1 and max(part_line_counts) - min(part_line_counts) <= 2
    )


@pytest.mark.parametrize("far_apart", [False, True])
def test_output_stays_ordered_with_irregular_line_numbers_and_duplicate_specs(
    spark, tmp_path, tokenizing_plans, far_apart
):
    bounds = [-(2**63), 2**63 - 1] if far_apart else [-151, 150]
    line_numbers = [None, bounds[0], *range(-150, 150), bounds[1]]
    lines = [(0, line_no, b"%d|1" % i) for i, line_no in enumerate(line_numbers)]
    lines += [
        (1, 1, b"a|1"),
        (1, 1, b"b|2"),
        (2, 1, None),
        (3, None, b"c| "),
        (None, 1, b"d|1"),
    ]
    lines += [(4, 1, b""), (4, 2, b"e|2"), (4, 3, b"f"), (5, 1, b"g|1")]
    specs = feed_specs(spark, "abcdef")
    feeds = Feeds.measure(
        specs.union(specs.filter("file_id = 5")),
        table(spark, SCHEMAS["feed_lines"], lines[::-1]),
    )
    run = tokenize_feeds(feeds, tmp_path, STAND_IN_PROVIDER)

    assert get_failed_statuses(run) == {
        1: "row_count_mismatch",
        2: "undecodable",
        3: "bad_rule",
        5: "row_count_mismatch",
    }
    assert content(tmp_path / "a") == "".join(
        f"{i}\x013\n" for i in range(len(line_numbers))
    )
    assert content(tmp_path / "e") == "e\x019\nf\x01\n"
    assert ("rangepartitioning" in tokenizing_plans[0]) == far_apart


def test_uses_range_partitioning_when_many_values_are_blank(
    spark, tmp_path, tokenizing_plans
):
    write_landing_files(tmp_path / "in", {"a": b"x|\n" * 200})
    tokenize_landed_files(
        feed_specs(spark, "a"), tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER
    )
    assert content(tmp_path / "out/a") == "x\x01\n" * 200
    assert "rangepartitioning" in tokenizing_plans[0]


def test_micro_batch_runs_file_discovery_once(spark, tmp_path):
    write_landing_files(
        tmp_path / "in",
        {"a": b"x|1\n", "empty": b"", "twin": b"x|2\n", "no_id": b"x|3\n"},
    )
    file_id = F.expr(
        "CASE filename WHEN 'late_twin' THEN 2 WHEN 'no_id' THEN NULL ELSE file_id END"
    )
    filenames = ["a", "empty", "twin", "late_twin", "no_id", "late"]
    specs, rows_read = with_scan_counter(
        feed_specs(spark, filenames).withColumn("file_id", file_id)
    )
    statuses = VersionedTable(spark, tmp_path / "statuses", REPORT_SCHEMA)
    runner = StreamRunner(tmp_path / "checkpoint")
    watch_landing(
        specs, tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER, statuses, runner
    ).awaitTermination()

    duplicate_id_rows = [
        (name, status)
        for name in ("twin", "late_twin")
        for status in ("missing", "row_count_mismatch")
    ]
    assert row_multiset(statuses.read().select("filename", "status")) == row_multiset(
        [("a", "ok"), ("empty", "missing"), *duplicate_id_rows]
    )
    assert {path.name: content(path) for path in tmp_path.glob("out/[a-z]*")} == {
        "a": "x\x013\n"
    }
    # The specs are scanned three times: for file discovery, line statistics and rule binding.
    assert rows_read.value == 3 * len(filenames)
