"""Streaming tests covering crash recovery and restarts. All identifiers and tokens are synthetic."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from cloakroom.jobs.feeds import REPORT_SCHEMA
from cloakroom.plans.common import DOMAINS, SSN_RULE
from cloakroom.providers import ServiceProvider, VaultProvider
from cloakroom.sinks.tables import KeyedTable, VersionedTable
from cloakroom.streaming.feeds import watch_landing
from cloakroom.streaming.intake import tokenize_stream
from cloakroom.streaming.monitors import (
    health_table,
    orphan_table,
    track_orphans,
    track_service_health,
)
from cloakroom.streaming.runner import StreamRunner, table_stream
from cloakroom.streaming.tokens import TOKEN_SCHEMA, emit_new_tokens
from tests.support import (
    STAND_IN_PROVIDER,
    RecordingService,
    row_multiset,
    content,
    feed_specs,
    write_landing_files,
    table,
)


class CrashingRunner(StreamRunner):
    """Runner that fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream, write_batch):
        def write_and_crash(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise InterruptedError("crashed on purpose")

        return super().start(stream, write_and_crash)


@pytest.fixture
def run(tmp_path):
    """Run a streaming query over the available data; with ``crash``, fail once first to force a micro-batch replay."""

    def run_stream(start_query, crash=False):
        if crash:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                start_query(
                    CrashingRunner(tmp_path / "checkpoint", state_partitions=2)
                ).awaitTermination()
        start_query(
            StreamRunner(tmp_path / "checkpoint", state_partitions=2)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows with a subset of a standard table's columns to its directory and return a stream over it."""

    def append_to_source(table_name, schema, rows):
        table(spark, schema, rows).write.mode("append").parquet(
            str(tmp_path / table_name)
        )
        return table_stream(spark, tmp_path / table_name, table_name)

    return append_to_source


def test_token_is_emitted_only_when_first_seen(spark, tmp_path, arrive, run):
    output = VersionedTable(spark, tmp_path / "out", TOKEN_SCHEMA)
    for rows in ([("a", "a"), ("a", None)], [("a", ""), ("b", "a")]):
        history = arrive("ident_history", "ssn string, licence_no string", rows)
        run(
            lambda runner: emit_new_tokens(history, DOMAINS, output, runner), crash=True
        )
    run(lambda runner: emit_new_tokens(history, DOMAINS, output, runner))
    assert row_multiset(output.read()) == row_multiset(
        [("ssn", "a"), ("ssn", "b"), ("licence_no", "a"), ("licence_no", "")]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_tokenize_stream_deduplicates_records_and_reports_lookup_misses(
    spark, tmp_path, arrive, run
):
    schema = "record_id bigint, ssn string"
    output = VersionedTable(spark, tmp_path / "out", schema)
    misses = VersionedTable(
        spark, tmp_path / "misses", "record_id bigint, domain string"
    )
    provider = VaultProvider(
        table(
            spark,
            "tokengroup string, token string, original_value string",
            [("ssn", "t", "1")],
        )
    )
    for rows in ([(5, "1"), (5, "1"), (6, "2")], [(6, "2"), (1, " ")]):
        records = arrive("party_intake", schema, rows)
        run(
            lambda runner: tokenize_stream(
                records, "record_id", [SSN_RULE], provider, output, misses, runner
            ),
            crash=True,
        )
    assert row_multiset(output.read()) == row_multiset([(5, "t"), (6, None), (1, None)])
    assert misses.read().collect() == [(6, "ssn")]


def test_matched_token_is_permanently_removed_from_orphans(
    spark, tmp_path, arrive, run
):
    orphans = orphan_table(spark, tmp_path / "out")

    def ingest_and_get_orphans(master_tokens, vault_tokens, crash):
        master_stream = arrive(
            "master_tokens", "token string", zip(master_tokens)
        ).select("token")
        vault_stream = arrive("token_vault", "token string", zip(vault_tokens))
        run(
            lambda runner: track_orphans(master_stream, vault_stream, orphans, runner),
            crash,
        )
        return sorted(orphans.read().collect())

    assert ingest_and_get_orphans("aab", ["b", "c", None], crash=True) == [
        ("a", "master_only", 2),
        ("c", "vault_only", 1),
    ]
    assert ingest_and_get_orphans("b", "ac", crash=False) == [("c", "vault_only", 2)]


def test_late_arriving_call_updates_metrics_for_its_event_date(
    spark, tmp_path, arrive, run
):
    health = health_table(spark, tmp_path / "out")
    schema = "sent_at timestamp_ntz, direction string, attempt int, http_status int, latency_ms int"
    old_ts = datetime(2020, 1, 1, 23, 59)
    new_ts = datetime(2025, 1, 1)
    for rows in (
        [(old_ts, "in", 1, 401, 10), (new_ts, "in", 1, None, None)],
        [(old_ts, "in", 2, 200, 15)],
    ):
        calls = arrive("service_calls", schema, rows)
        run(lambda runner: track_service_health(calls, health, runner), crash=True)
    assert sorted(health.read().collect()) == [
        (date(2020, 1, 1), "in", 2, 1, 1, 0, 12.5, 15),
        (date(2025, 1, 1), "in", 1, 0, 0, 1, None, None),
    ]


def test_landing_files_are_tokenized_once_and_bad_file_does_not_stop_stream(
    spark, tmp_path, run
):
    statuses = VersionedTable(spark, tmp_path / "statuses", REPORT_SCHEMA)
    service = RecordingService(tmp_path / "calls")
    job_args = (
        feed_specs(spark, ["a", "bad", "b 2"]),
        tmp_path / "in",
        tmp_path / "out",
        ServiceProvider(service),
        statuses,
    )
    write_landing_files(
        tmp_path / "in", {"a": b"x|1\nx|1\n", "bad": b"x\n", "unlisted": b"x|5\n"}
    )
    run(lambda runner: watch_landing(*job_args, runner), crash=True)
    write_landing_files(tmp_path / "in/b 2", {"part-0": b"y|2\n", "part-1": b"z|2\n"})
    for part_file in (tmp_path / "in/b 2").iterdir():
        os.utime(part_file, (0, datetime(2001, 1, 1).timestamp()))
    run(lambda runner: watch_landing(*job_args, runner))
    assert row_multiset(statuses.read().select("filename", "status")) == row_multiset(
        [("a", "ok"), ("bad", "bad_rule"), ("b 2", "ok")]
    )
    assert (content(tmp_path / "out/a"), content(tmp_path / "out/b 2")) == (
        "x\x013\n" * 2,
        "y\x019\nz\x019\n",
    )
    assert service.asked("data") == ["1", "2"]


def test_stream_handles_special_filenames_and_skips_invalid_specs(spark, tmp_path, run):
    filenames = ["_x.dat", "a:b", "plain.gz", "../outside"]
    write_landing_files(tmp_path / "in", dict.fromkeys(filenames, b"x|1\n"))
    statuses = VersionedTable(spark, tmp_path / "statuses", REPORT_SCHEMA)
    job_args = (
        feed_specs(spark, filenames),
        tmp_path / "in",
        tmp_path / "out",
        STAND_IN_PROVIDER,
        statuses,
    )
    run(lambda runner: watch_landing(*job_args, runner))
    assert [row.status for row in sorted(statuses.read().collect())] == [
        "ok",
        "ok",
        "ok",
        "bad_path",
    ]
    assert {content(tmp_path / "out" / filename) for filename in filenames[:3]} == {
        "x\x013\n"
    }


def test_keyed_table_writes_only_changed_rows_until_compaction(spark, tmp_path):
    squares = KeyedTable(
        spark, tmp_path, "id bigint, value bigint", ["id"], compact_after=3
    )
    squares.apply(spark.range(1000).selectExpr("id", "id * id AS value"), "all")
    for value in (1, 2):
        squares.apply(
            table(spark, "id bigint, value bigint", [(7, value)]), f"set-{value}"
        )
    assert spark.read.parquet(str(tmp_path / "v*/*")).count() == 1002

    squares.apply(
        table(spark, "id bigint, value bigint", [(8, None)]),
        "drop",
        present=F.col("value").isNotNull(),
    )
    assert spark.read.parquet(str(tmp_path / "v000001/*")).count() == 999
    squares.apply(table(spark, "id bigint, value bigint", [(9, 0)]), "later")
    assert sorted(squares.read().filter("id BETWEEN 6 AND 9").collect()) == [
        (6, 36),
        (7, 2),
        (9, 0),
    ]
