"""Tests for feed jobs using landed files on disk. All content, including malformed data, is synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from cloakroom.jobs import feeds as feed_jobs
from cloakroom.jobs.classifier import train_column_classifier
from cloakroom.jobs.feeds import (
    FeedsFailedError,
    load_landed_files,
    open_landed_files,
    tokenize_landed_files,
    transcode_files,
)
from cloakroom.operators.column_traits import extract_column_features
from cloakroom.operators.feeds import Feeds
from cloakroom.providers import ServiceProvider, VaultProvider
from cloakroom.sources.tables import SCHEMAS
from cloakroom.storage import Location, checkpoint_with_count
from tests.support import (
    STAND_IN_PROVIDER,
    RecordingService,
    row_multiset,
    content,
    get_failed_statuses,
    feed_specs,
    write_landing_files,
    table,
)


def test_publishes_valid_files_and_reports_all_statuses(spark, tmp_path):
    files = {
        "utf8": b'\xef\xbb\xbf"a|1-23\r\n\r\nNA| \n null \nx\x01y|4\n007|123.0',
        "legacy": b"caf\xc3\xa9|1\n\x80|2\n",
        "blank": b"a|\nb| \n",
        "wide": b"a|1\nb|2|\n",
        "narrow": b"a\n",
        "empty": b"\n\r\n",
    }
    write_landing_files(tmp_path / "in", files)
    with pytest.raises(FeedsFailedError) as exc_info:
        tokenize_landed_files(
            feed_specs(spark, [*files, "absent"]),
            tmp_path / "in",
            tmp_path / "out",
            STAND_IN_PROVIDER,
        )

    assert sorted(row[:6] for row in exc_info.value.run.report.collect()) == [
        (0, "utf8", 5, 2, "ok", 5),
        (1, "legacy", 2, 2, "ok", 2),
        (2, "blank", 2, 2, "ok", 2),
        (3, "wide", 2, 2, "too_wide", 0),
        (4, "narrow", 1, 1, "bad_rule", 0),
        (5, "empty", 0, None, "empty", 0),
        (6, "absent", 0, None, "missing", 0),
    ]
    assert {path.name: content(path) for path in (tmp_path / "out").glob("[a-z]*")} == {
        "utf8": '"a\x01193\nNA\x01\n null \x01\n007\x01193\n',
        "legacy": "caf\xc3\xa9\x013\n\N{EURO SIGN}\x019\n",
        "blank": "a\x01\nb\x01\n",
    }
    assert spark.read.parquet(
        str(tmp_path / "out/_runs/000001/quarantine")
    ).collect() == [(0, 5, "x\x01y\x015")]


def test_splits_large_file_across_tasks_and_preserves_row_order(
    spark, crowded, tmp_path
):
    write_landing_files(
        tmp_path / "in",
        {"a": b"".join(b"%d|%d\n" % (row, row % 2) for row in range(500))},
    )
    tokenize_landed_files(
        feed_specs(spark, "a"), tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER
    )
    assert len(list(tmp_path.glob("out/a/part-*"))) > 1
    assert content(tmp_path / "out/a") == "".join(
        f"{row}\x01{'73'[row % 2]}\n" for row in range(500)
    )


def test_tokenizes_every_field_of_wide_file(spark, tmp_path):
    num_fields = 36
    rules = (
        list(range(num_fields, 0, -1)),
        ["ssn"] * num_fields,
        ["digits"] * num_fields,
        ["int"] * num_fields,
    )
    specs = table(spark, SCHEMAS["feed_specs"], [(0, "a", "", "", "|", *rules)])
    write_landing_files(
        tmp_path / "in", {"a": b"|".join([b"1", b"2"] * (num_fields // 2)) + b"\n3\n"}
    )
    tokenize_landed_files(specs, tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER)
    rows = [line.split("\x01") for line in content(tmp_path / "out/a").splitlines()]
    assert rows == [["3", "9"] * (num_fields // 2), ["1"] + [""] * (num_fields - 1)]


def test_restart_processes_remaining_files_and_detects_changed_input(
    spark, tmp_path, monkeypatch
):
    write_landing_files(tmp_path / "in", {"a": b"a|1\n", "b": b"b|2\n", "c": b"c|3\n"})
    folders = (tmp_path / "in", tmp_path / "out")
    specs = feed_specs(spark, "abc")
    original_publish = feed_jobs._publish_complete

    def interrupt_before_third_file(files, *args):
        original_publish(files.filter("filename != 'c'"), *args).collect()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed_jobs, "_publish_complete", interrupt_before_third_file)
        tokenize_landed_files(specs, *folders, STAND_IN_PROVIDER)

    write_landing_files(tmp_path / "in", {"b": b"b|4\n"})
    service = RecordingService(tmp_path / "calls")
    run = tokenize_landed_files(specs, *folders, ServiceProvider(service), check=False)
    assert service.asked("data") == ["3"]
    assert dict(run.report.select("filename", "status").collect()) == {
        "a": "ok",
        "b": "output_taken",
        "c": "ok",
    }
    assert [content(tmp_path / "out" / name) for name in "abc"] == [
        "a\x013\n",
        "b\x019\n",
        "c\x011\n",
    ]


def test_file_with_row_count_mismatch_is_not_published(spark, tmp_path, monkeypatch):
    original_tokenized = Feeds.tokenized
    monkeypatch.setattr(
        Feeds,
        "tokenized",
        lambda *args: original_tokenized(*args).filter("line_no = 1"),
    )
    write_landing_files(tmp_path / "in", {"a": b"a|1\n", "b": b"b|2\nb|3\n"})
    run = tokenize_landed_files(
        feed_specs(spark, "ab"),
        tmp_path / "in",
        tmp_path / "out",
        STAND_IN_PROVIDER,
        check=False,
    )
    assert get_failed_statuses(run) == {1: "row_count_mismatch"}
    assert (tmp_path / "out/a").exists() and not (tmp_path / "out/b").exists()


def test_unresolved_values_are_emptied_and_counted(spark, tmp_path):
    vault = table(
        spark,
        "tokengroup string, token string, original_value string",
        [("ssn", " t ", "1")],
    )
    write_landing_files(tmp_path / "in", {"a": b"a|1\nb|2\nc|2\nd|-\n"})
    for _ in ("first run", "restart"):
        with pytest.raises(FeedsFailedError, match="without a token: 2"):
            tokenize_landed_files(
                feed_specs(spark, "a"),
                tmp_path / "in",
                tmp_path / "out",
                VaultProvider(vault),
            )
    assert content(tmp_path / "out/a") == "a\x01 t \nb\x01\nc\x01\nd\x01\n"
    assert spark.read.parquet(
        str(tmp_path / "out/_runs/000001/unresolved")
    ).collect() == [(0, 2, 2)]


def test_supports_declared_and_detected_encodings(spark, tmp_path):
    text = "Анна Смирнова, заявление принято|1\r\n\nждёт проверки|2\n"
    files = {"wide": text.encode("utf-16"), "guessed": text.encode("koi8-r")}
    files |= {
        "broken": b"a\0\n\0b",
        "usual": b"H\xe9l\xe8ne re\xe7ue \xe0 Besan\xe7on \x81|1",
    }
    write_landing_files(tmp_path / "in", files)
    encodings = table(
        spark, "file_id bigint, encoding string", enumerate(["utf-16le", "detect"] * 2)
    )
    specs = feed_specs(spark, files).join(encodings, "file_id")
    run = tokenize_landed_files(
        specs, tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER, check=False
    )
    assert get_failed_statuses(run) == {2: "undecodable"}
    expected = "Анна Смирнова, заявление принято\x013\nждёт проверки\x019\n"
    assert (
        content(tmp_path / "out/wide") == content(tmp_path / "out/guessed") == expected
    )


def test_specs_with_same_output_path_are_both_published(spark, tmp_path):
    write_landing_files(tmp_path / "in", {"a": b"a|1\n"})
    tokenize_landed_files(
        feed_specs(spark, "aa"), tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER
    )
    assert content(tmp_path / "out/a") == content(tmp_path / "out/a.1") == "a\x013\n"


@pytest.mark.parametrize(
    "encoding",
    [None, "utf-16-le", "utf-16-be", "utf-16", "utf-32-be", "cp1253", "shift_jis"],
)
def test_preserves_lines_across_part_file_and_split_boundaries(
    spark, crowded, tmp_path, encoding
):
    # In UTF-16/32, these characters contain the line feed byte, and a false newline can even span two adjacent characters.
    word = {"cp1253": "λέξη", "shift_jis": "ソ表ポ"}.get(
        encoding, "\u0a05\u0100\u0a05\ufeff😊"
    )
    lines = [f"{word}\r" * (index % 5) for index in range(300)]
    data = "".join(f"{line}\n" for line in lines).encode(encoding or "utf-8")
    write_landing_files(
        tmp_path / "odd [name] %20*",
        {
            f"part-{offset:06}": data[offset : offset + 333]
            for offset in range(0, len(data), 333)
        },
    )
    specs = feed_specs(spark, ["odd [name] %20*"]).withColumn(
        "encoding", F.lit(encoding).cast("string")
    )
    lines_df = open_landed_files(
        specs, tmp_path, Location(spark, tmp_path / "scratch")
    ).lines
    assert row_multiset(lines_df) == row_multiset(
        (0, line_no, line.encode()) for line_no, line in enumerate(lines, 1)
    )


def test_path_encoding_and_corruption_errors_are_isolated_per_file(spark, tmp_path):
    compressed = gzip.compress(b"x|1\n")
    valid_files = dict.fromkeys(["_x.dat", ".hidden", "a:b", "plain.gz"], b"x|1\n") | {
        "packed.gz": compressed
    }
    write_landing_files(
        tmp_path / "in",
        valid_files
        | {"cut.gz": compressed[:-9], "odd_encoding": b"x|1\n", "odd_output": b"x|1\n"},
    )
    specs = feed_specs(
        spark, [*valid_files, "cut.gz", "odd_encoding", "odd_output", "../in/a:b"]
    ).withColumns(
        {
            "encoding": F.when(F.col("filename") == "odd_encoding", "no-such-encoding"),
            "output_path": F.when(
                F.col("filename") == "odd_output", "../protected/"
            ).otherwise(""),
        }
    )
    run = tokenize_landed_files(
        specs, tmp_path / "in", tmp_path / "out", STAND_IN_PROVIDER, check=False
    )
    assert get_failed_statuses(run) == {
        5: "unreadable",
        6: "bad_encoding",
        7: "bad_path",
        8: "bad_path",
    }
    assert {content(tmp_path / "out" / name) for name in valid_files} == {"x\x013\n"}
    assert not (tmp_path / "protected").exists()


def test_load_preserves_raw_values_and_reports_rejected_files(spark, tmp_path):
    write_landing_files(
        tmp_path / "in", {"a": b'\n NA |\\"|\r\n\n007\n', "b": b"x\nx|y\n", "c": b""}
    )
    loaded_df = load_landed_files(
        feed_specs(spark, "abcd"), tmp_path / "in", tmp_path / "out"
    )
    assert sorted(loaded_df.collect()) == [
        (0, 1, [" NA ", '\\"', None]),
        (0, 2, ["007", None, None]),
    ]
    assert spark.read.parquet(str(tmp_path / "out/rejected")).collect() == [
        (1, "b", 2, 1, "too_wide")
    ]


def test_classifier_trains_on_single_identifier_type(spark, tmp_path):
    lines = [
        (file_id, row, b"note %d|%09d" % (row, 7**row))
        for file_id in range(3)
        for row in range(10)
    ]
    feeds = Feeds.measure(
        feed_specs(spark, "abc"), table(spark, SCHEMAS["feed_lines"], lines)
    )
    features, _ = checkpoint_with_count(extract_column_features(feeds))
    model = train_column_classifier(features.filter("file_id > 0"), tmp_path / "model")
    predictions = model.transform(features.filter("file_id = 0")).select(
        "col_position", "predicted"
    )
    assert dict(predictions.collect()) == {1: "none", 2: "ssn"}


def test_transcoded_files_are_utf8_in_line_order(spark, tmp_path):
    lines = [
        (1, 90, b"\xe9\x80"),
        (1, 3, b"\xef\xbb\xbfa\r"),
        (1, 20, b""),
        (2, 1, b"\xc3\xa9"),
    ]
    transcode_files(table(spark, SCHEMAS["feed_lines"], lines), tmp_path / "out")
    assert content(tmp_path / "out/1.txt") == "a\n\n\xe9\N{EURO SIGN}\n"
    assert content(tmp_path / "out/2.txt") == "\xe9\n"
