"""Command-line interface: ``python -m cloakroom <command> <settings.toml>``.

Each command prints a short summary that contains no field values, so a scheduler can safely email it. The exit
code is 0 only if all work succeeded.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.config import (
    ConfigError,
    Settings,
    open_provider,
    open_source,
    read_feed_specs,
    read_rules,
)
from cloakroom.jobs.deliveries import rebuild_deliveries
from cloakroom.jobs.export import Export
from cloakroom.jobs.feeds import REPORT_SCHEMA, open_landed_files, tokenize_landed_files
from cloakroom.jobs.ledger import Ledger
from cloakroom.jobs.reconcile import reconcile
from cloakroom.jobs.tables import tokenize_into
from cloakroom.operators.feed_audits import malformed_lines
from cloakroom.operators.reconcile import TableComparison
from cloakroom.session import get_session
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import Location, shared_folder
from cloakroom.streaming.feeds import watch_landing
from cloakroom.streaming.runner import StreamRunner


def _check_files(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Validate the configured files without calling a provider or publishing output."""
    job_config = settings["tokenize_files"]
    with shared_folder(spark).staging() as scratch:
        feeds = open_landed_files(
            read_feed_specs(spark, job_config),
            job_config["input_dir"].format(run=run_ts),
            scratch,
        )
        problem_counts = malformed_lines(feeds).groupBy("file_id", "problem").count()
        problems = problem_counts.groupBy("file_id").agg(
            F.collect_list(F.struct("problem", "count")).alias("lines")
        )
        files, exit_code = feeds.layout.join(problems, "file_id", "left"), 0
        for file in files.orderBy("file_id").toLocalIterator():
            issues = [
                f"{line_count} {problem}"
                for problem, line_count in sorted(file.lines or ())
            ]
            issues += [
                f"rule {rule.rule_no} {rule.verdict}"
                for rule in file.rules
                if rule.verdict != "ok"
            ]
            print(
                ", ".join(
                    [f"{file.filename}: {file.status}", f"{file.rows_in} rows", *issues]
                )
            )
            exit_code |= file.status != "ok"
    return exit_code


def _tokenize_files(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Tokenize the configured delimited files."""
    job_config = settings["tokenize_files"]
    specs = read_feed_specs(spark, job_config)
    provider = open_provider(spark, settings["provider"])
    input_dir, output_dir = (
        job_config[key].format(run=run_ts) for key in ("input_dir", "output_dir")
    )
    return _print_statuses(
        tokenize_landed_files(
            specs, input_dir, output_dir, provider, check=False
        ).report
    )


def _watch_files(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Tokenize the configured files as they arrive; if no interval is set, process new files once and exit."""
    job_config = settings["tokenize_files"]
    specs = read_feed_specs(spark, job_config)
    provider = open_provider(spark, settings["provider"])
    input_dir, output_dir = (
        job_config[key].format(run=run_ts) for key in ("input_dir", "output_dir")
    )
    state_dir = Location(spark, output_dir) / "_watch"
    status_table = VersionedTable(spark, state_dir / "statuses", REPORT_SCHEMA)
    runner = StreamRunner(state_dir / "checkpoint", job_config.get("interval"))
    watch_landing(
        specs, input_dir, output_dir, provider, status_table, runner
    ).awaitTermination()
    return _print_statuses(status_table.read())


def _print_statuses(report: DataFrame) -> int:
    exit_code = 0
    for file in report.orderBy("file_id").toLocalIterator():
        warning = (
            f", {file.emptied} fields emptied for want of a token"
            if file.emptied
            else ""
        )
        print(
            f"{file.filename}: {file.status}, {file.rows_in} rows in, {file.rows_out} rows out{warning}"
        )
        exit_code |= file.status != "ok" or bool(file.emptied)
    return exit_code


def _tokenize_table(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Tokenize the sensitive columns of a table."""
    job_config = settings["tokenize_table"]
    provider = open_provider(spark, settings["provider"])
    with shared_folder(spark).staging() as scratch:
        source = open_source(spark, job_config["source"], scratch)
        run = tokenize_into(
            source,
            read_rules(job_config),
            provider,
            job_config["output"].format(run=run_ts),
        )
    for column, coverage in run.coverage.items():
        print(f"{column}: {coverage.answered} of {coverage.asked} values tokenized")
    return (
        0
        if all(
            coverage.answered == coverage.asked for coverage in run.coverage.values()
        )
        else 1
    )


def _export(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Export the token/plaintext pairs that have not been delivered yet."""
    job_config = settings["export"]
    provider = open_provider(spark, settings["provider"])
    export = Export(
        Ledger(spark, job_config["ledger"]),
        job_config["outbox"],
        provider,
        read_rules(job_config),
        job_config["order_by"],
    )
    source = open_source(spark, job_config["source"])
    if "changed" in job_config:
        delivery = export.run_changes(
            source, run_ts, job_config["changed"], **job_config.given("start", "end")
        )
    else:
        delivery = export.run(source, run_ts)
    for domain, counts in delivery.counts.items():
        print(
            f"{domain}: "
            + ", ".join(f"{count} {outcome}" for outcome, count in counts.items())
        )
    print(f"{delivery.records} pairs in {delivery.pair_file}")
    return int(
        any(
            counts["unresolved"] or counts["unwritable"]
            for counts in delivery.counts.values()
        )
    )


def _import_ledger(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Import legacy CSV ledgers as delivered tokens, along with the run history if configured."""
    job_config = settings["export"]
    ledger = Ledger(spark, job_config["ledger"])
    print(
        f"{ledger.import_csv(job_config['csv_ledgers'], run_ts).count()} tokens imported"
    )
    if "csv_history" in job_config:
        print(
            f"{ledger.import_history(job_config['csv_history']).count()} runs imported"
        )
    return 0


def _compact_ledger(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Compact the ledger and deduplicate its delivered tokens."""
    print(
        f"{Ledger(spark, settings['export']['ledger']).compact().count()} tokens kept"
    )
    return 0


def _rebuild_deliveries(
    spark: SparkSession, settings: Settings, run_ts: datetime
) -> int:
    """Regenerate the pair and trigger files for all completed exports."""
    job_config = settings["export"]
    provider = open_provider(spark, settings["provider"])
    ledger = Ledger(spark, job_config["ledger"])
    output_dir = job_config["rebuild_dir"].format(run=run_ts)
    pairs = rebuild_deliveries(
        ledger.tokens(), ledger.runs(), read_rules(job_config), provider, output_dir
    )
    print(f"{pairs.count()} pairs rebuilt in {output_dir}")
    return 0


def _reconcile(spark: SparkSession, settings: Settings, run_ts: datetime) -> int:
    """Compare the master's tokens with the vault's and write the reports."""
    job_config = settings["reconcile"]
    with shared_folder(spark).staging() as scratch:
        sources = [
            open_source(spark, job_config[side], scratch)
            for side in ("master", "vault")
        ]
        comparison = TableComparison.prepare(
            *sources,
            **job_config.given("key", "excluded", "audit_columns", "keep_nulls"),
        )
        result = reconcile(comparison, job_config["report_dir"], run_ts)
    summary = result.summary().first()
    for metric, value in summary.asDict().items():
        print(f"{metric}: {value}")
    print(f"reports in {result.folder}")
    return 0 if summary.status == "ok" else 1


_COMMANDS = {
    "check-files": _check_files,
    "tokenize-files": _tokenize_files,
    "watch-files": _watch_files,
    "tokenize-table": _tokenize_table,
    "export": _export,
    "import-ledger": _import_ledger,
    "compact-ledger": _compact_ledger,
    "rebuild-deliveries": _rebuild_deliveries,
    "reconcile": _reconcile,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="cloakroom", description="Tokenize, export and reconcile identifiers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("settings", type=Path, help="a TOML file")
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="defaults to now; give a stopped run's time to resume that run",
        )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cloakroom").setLevel(logging.INFO)
    try:
        settings = Settings.load(args.settings)
        return _COMMANDS[args.command](get_session(), settings, args.run_time)
    except ConfigError as error:
        parser.error(str(error))
