"""Tokenize, load and transcode delimited files. The file list stays in a DataFrame to scale to many files."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.operators.charsets import DEFAULT_CODE_PAGE
from cloakroom.operators.feeds import RULE_ARRAY_COLUMNS, Feeds, is_malformed, transcode
from cloakroom.operators.lookup import lookup_join
from cloakroom.providers.base import TokenProvider
from cloakroom.session import run_concurrently
from cloakroom.sinks.tables import publish_table, write_tables
from cloakroom.sinks.text_files import (
    TextSize,
    read_output_note,
    publish_parts,
    stage_parts,
    text_size,
    write_text_files,
)
from cloakroom.sources.landing import LandingSnapshot
from cloakroom.sources.lines import ListedFiles
from cloakroom.storage import (
    AnyPath,
    Location,
    cached,
    observe_metrics,
    shared_folder,
    work_folder,
)
from cloakroom.task_files import relative_path, spread

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "file_id bigint, filename string, rows_in bigint, width int, status string, rows_out bigint, "
    "emptied bigint, charset string, confidence double"
)
# Per-output metadata: a hash of its input and rules, and the number of fields emptied because no token was found.
_FILE_METADATA_SCHEMA = "fingerprint bigint, emptied bigint"


@dataclass(frozen=True)
class FeedRun:
    """Result of a tokenization run: the per-file ``report`` and, if requested, the published ``lines``.

    ``failed`` maps each non-``ok`` status to its file count. ``emptied`` counts the fields that got no token.
    """

    report: DataFrame
    failed: Mapping[str, int]
    emptied: int
    lines: DataFrame | None


class FeedsFailedError(RuntimeError):
    """Raised when files were not published or had fields emptied. All others were published; see ``run.report``."""

    def __init__(self, run: FeedRun) -> None:
        super().__init__(
            f"files not tokenized, by status: {dict(run.failed)}; fields without a token: {run.emptied}"
        )
        self.run = run


def tokenize_landed_files(
    specs: DataFrame,
    input_dir: AnyPath,
    output_dir: AnyPath,
    provider: TokenProvider,
    *,
    check: bool = True,
    listed: ListedFiles | None = None,
) -> FeedRun:
    """Read the files in ``specs`` from ``input_dir`` and tokenize them with :func:`tokenize_feeds`.

    If ``check`` is true, raise :class:`FeedsFailedError` after the run unless every file is ``ok`` and every value
    was tokenized. See :func:`open_landed_files` for ``listed``.
    """
    with shared_folder(specs.sparkSession).staging() as scratch:
        run = tokenize_feeds(
            open_landed_files(specs, input_dir, scratch, listed=listed),
            output_dir,
            provider,
        )
    if check and (run.failed or run.emptied):
        raise FeedsFailedError(run)
    return run


def tokenize_feeds(
    feeds: Feeds,
    output_dir: AnyPath,
    provider: TokenProvider,
    *,
    keep_lines: bool = False,
) -> FeedRun:
    """Tokenize each valid file and publish it as ``<output_dir>/<output_path>/<filename>``.

    Output is UTF-8, U+0001-delimited and in input order. An invalid file does not block the others. The report,
    quarantined rows and unresolved value counts are written to a new directory under ``<output_dir>/_runs``.
    A rerun publishes any remaining files. Existing output from different input is never overwritten; the file
    gets the status ``output_taken`` instead.
    """
    spark = feeds.lines.sparkSession
    output = Location(spark, output_dir)
    run_number = (
        max((int(run.name) for run in (output / "_runs").children()), default=0) + 1
    )
    run_dir = output / "_runs" / f"{run_number:06d}"

    with shared_folder(spark).staging() as scratch, output.staging() as staging:
        files, max_rules, size, max_pieces = _plan_outputs(
            feeds.layout, output, scratch
        )
        pending_feeds = replace(feeds, layout=files.filter("pending"))
        with cached(
            pending_feeds.tokenized(provider, max_rules, size, scratch, max_pieces)
        ) as rows:
            lines = rows.filter("writable").select("file_id", "line_no", "line")
            # Run this write first to populate the cache; concurrent writes would each recompute the rows.
            stage_parts(lines, staging, "file_id", ["line_no"])
            saved_lines, _ = run_concurrently(
                spark,
                lambda: (
                    work_folder(spark, "tokenized-lines").pin(lines)
                    if keep_lines
                    else None
                ),
                lambda: _write_error_records(rows, run_dir),
            )
            report = publish_table(
                _publish_complete(files, rows, staging), run_dir / "report"
            )

    status_counts = (
        report.groupBy("status").agg(F.count("*"), F.sum("emptied")).collect()
    )
    failed = {status: count for status, count, _ in status_counts if status != "ok"}
    emptied = sum(field_count for _, _, field_count in status_counts)
    if keep_lines and failed.keys() & {"row_count_mismatch", "not_published"}:
        published = report.filter(F.col("status") == "ok").select("file_id")
        saved_lines = lookup_join(
            saved_lines,
            published,
            ["file_id"],
            "left_semi",
            max_entries=feeds.file_count,
        )
    log.info(
        "tokenized %d files under %s; not ok: %s; emptied fields: %d",
        feeds.file_count,
        output,
        failed,
        emptied,
    )
    return FeedRun(report, failed, emptied, saved_lines)


def _plan_outputs(
    layout: DataFrame, output: Location, scratch: Location
) -> tuple[DataFrame, int, TextSize, float]:
    """Add each file's output ``name`` and ``pending`` flag to the layout.

    Also returns the maximum rule count, total size and sum of ``max_pieces`` across pending files.
    If several specs share an output name, all but the first get their ``file_id`` appended.
    """
    name = F.col("name")
    status = F.col("status")
    is_pending = F.col("pending")
    is_first = F.col("file_id") == F.min("file_id").over(Window.partitionBy("name"))
    fingerprint_matches = F.from_json("note", _FILE_METADATA_SCHEMA)[
        "fingerprint"
    ].eqNullSafe(F.col("fingerprint"))
    error_status = F.when(name.isNull(), "bad_path").when(
        F.col("note").isNotNull() & ~fingerprint_matches, "output_taken"
    )
    files = (
        spread(
            layout.withColumn("name", relative_path("output_path", "filename")), "name"
        )
        .withColumn(
            "name",
            F.when(is_first, name).otherwise(F.concat(name, F.lit("."), "file_id")),
        )
        .withColumn("note", read_output_note(output, name))
        .withColumn(
            "fingerprint", F.xxhash64("checksum", "delimiter", *RULE_ARRAY_COLUMNS)
        )
        .withColumn("status", F.coalesce(F.when(status == "ok", error_status), status))
        .withColumn("pending", (status == "ok") & F.col("note").isNull())
    )
    aggregations = [
        (F.max, F.size("rules")),
        (F.sum, F.col("rows_in")),
        (F.sum, F.col("byte_count")),
    ]
    metrics = F.array(
        *[agg_func(F.when(is_pending, column)) for agg_func, column in aggregations]
    )
    files, observation = observe_metrics(
        files,
        metrics.alias("work"),
        F.sum(F.when(is_pending, F.col("max_pieces"))).alias("pieces"),
    )
    materialized = scratch.pin(files)
    max_rules, *size = (metric or 0 for metric in observation.get["work"])
    return materialized, max_rules, TextSize(*size), observation.get["pieces"] or 0


def _write_error_records(rows: DataFrame, run_dir: Location) -> None:
    """Quarantine unwritable rows and write the unresolved value counts per file and column position."""
    unwritable = rows.filter(~F.col("writable")).select("file_id", "line_no", "line")
    unresolved = rows.select("file_id", F.explode("unresolved").alias("col_position"))
    write_tables(
        run_dir,
        quarantine=unwritable,
        unresolved=unresolved.groupBy("file_id", "col_position").count(),
    )


def _publish_complete(
    files: DataFrame, rows: DataFrame, staging: Location
) -> DataFrame:
    """Build the report DataFrame, which publishes pending files as a side effect when evaluated.

    A file is published only if its input row count equals the number of rows written or quarantined.
    """
    counts = rows.groupBy("file_id").agg(
        F.count("*").alias("rows_done"), F.sum(F.size("unresolved")).alias("emptied")
    )
    is_pending = F.col("pending")
    is_complete = F.col("rows_done").eqNullSafe(F.col("rows_in"))
    metadata = F.to_json(F.struct("fingerprint", "emptied"))
    is_published = publish_parts(
        staging, "file_id", F.when(is_pending & is_complete, F.col("name")), metadata
    )
    error_status = F.when(is_pending & ~is_complete, "row_count_mismatch").when(
        is_pending & ~is_published, "not_published"
    )
    emptied = F.coalesce(
        "emptied", F.from_json("note", _FILE_METADATA_SCHEMA)["emptied"]
    )
    is_ok = F.col("status") == "ok"
    return (
        spread(files.join(counts, "file_id", "left"), "name")
        .withColumn("status", error_status.otherwise(F.col("status")))
        .withColumns(
            {
                "rows_out": F.when(is_ok, F.col("rows_in")).otherwise(0),
                "emptied": F.when(is_ok, emptied).otherwise(0),
                "charset": F.when(F.col("used_fallback"), DEFAULT_CODE_PAGE).otherwise(
                    F.col("charset")
                ),
            }
        )
        .select(*StructType.fromDDL(REPORT_SCHEMA).names)
    )


def list_landed_files(
    specs: DataFrame, input_dir: AnyPath, scratch: Location
) -> ListedFiles:
    """Look up each configured file at ``<input_dir>/<input_path>/<filename>``."""
    encoding = (
        F.col("encoding") if "encoding" in specs.columns else F.lit(None).cast("string")
    )
    files = specs.select(
        "file_id",
        relative_path("input_path", "filename").alias("path"),
        encoding.alias("encoding"),
    )
    return ListedFiles.look_up(files, Location(specs.sparkSession, input_dir), scratch)


def open_landed_files(
    specs: DataFrame,
    input_dir: AnyPath,
    scratch: Location,
    *,
    skip_empty: bool = False,
    code_pages: Collection[str] | None = None,
    listed: ListedFiles | None = None,
) -> Feeds:
    """Read the files in ``specs`` through a snapshot in ``scratch``. See :class:`LandingSnapshot` for the options.

    A file that is neither UTF-8 nor Windows-1252 needs an ``encoding`` in its spec: a codec name or ``detect``.
    Pass ``listed`` to reuse a :func:`list_landed_files` result for exactly these specs.
    """
    listed = listed or list_landed_files(specs, input_dir, scratch)
    snapshot = LandingSnapshot.read(
        listed, scratch, skip_empty=skip_empty, code_pages=code_pages
    )
    return Feeds.measure(
        specs, snapshot.lines, as_read=snapshot.files, file_count=listed.count
    )


def load_landed_files(
    specs: DataFrame, input_dir: AnyPath, output_dir: AnyPath
) -> DataFrame:
    """Load landed files into the table ``<output_dir>/rows`` with ``file_id``, ``row_no`` and string ``fields``.

    Missing and empty files are skipped. Malformed and unreadable ones are listed in ``<output_dir>/rejected``.
    """
    spark = specs.sparkSession
    output = Location(spark, output_dir)
    with shared_folder(spark).staging() as scratch, output.publishing() as staging:
        feeds = open_landed_files(specs, input_dir, scratch, skip_empty=True)
        rows = feeds.table().withColumnRenamed("line_no", "row_no")
        rejected = feeds.layout.filter(is_malformed()).select(
            "file_id", "filename", "rows_in", "width", "status"
        )
        write_tables(staging, rows=rows, rejected=rejected)
    return (output / "rows").read_table(rows.schema)


def transcode_files(lines: DataFrame, output_dir: AnyPath) -> DataFrame:
    """Write each file as ``<output_dir>/<file_id>.txt`` in UTF-8 with LF line endings and return the decoded lines."""
    decoded = transcode(lines)
    # The raw size is a good enough estimate for choosing the number of part files, and avoids decoding.
    size = TextSize(*lines.agg(text_size(F.col("raw_line"))).first()[0])
    file_names = (
        lines.select("file_id")
        .distinct()
        .withColumn("name", F.concat("file_id", F.lit(".txt")))
    )
    with Location(lines.sparkSession, output_dir).publishing() as staging:
        write_text_files(
            decoded, staging, file_names, key="file_id", order_by=["line_no"], size=size
        )
    return decoded
