"""Read landed text files as numbered lines, transcoding to UTF-8 when the encoding is declared or detected."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.encoding import as_utf8, strip_bom
from cloakroom.functions.evaluation import evaluate_once
from cloakroom.operators.charsets import (
    DEFAULT_CODE_PAGE,
    WIDE_CHARSETS,
    detect_charsets,
)
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.ordering import POSITION_COLUMN, number_chunked_rows
from cloakroom.sources.lines import DETECT, ListedFiles
from cloakroom.storage import Location

# These encodings skip transcoding: a file is read as UTF-8, or entirely as Windows-1252 if any line is invalid.
_PASSTHROUGH_ENCODINGS = ("ascii", "utf-8", DEFAULT_CODE_PAGE)


@dataclass(frozen=True)
class LandingSnapshot:
    """A snapshot of landed files with stable line numbers, unaffected if a sender later overwrites a file.

    ``lines`` has ``file_id``, ``line_no`` and ``raw_line``, which is null if it is invalid in the file's encoding.
    ``files`` has ``file_id``, ``problem`` (the read error, if any), ``charset`` and the detection ``confidence``.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def read(
        cls,
        listing: ListedFiles,
        scratch: Location,
        *,
        skip_empty: bool = False,
        code_pages: Collection[str] | None = None,
    ) -> LandingSnapshot:
        """Read the listed files into a snapshot.

        ``skip_empty`` drops empty lines before numbering. ``code_pages`` limits the candidates for encoding detection.
        """
        charset_columns = {
            "charset": F.nullif("encoding", F.lit(DETECT)),
            "confidence": F.lit(None).cast("double"),
        }
        listing = replace(listing, files=listing.files.withColumns(charset_columns))
        needs_detection = DETECT in listing.encodings
        if needs_detection:
            listing = _with_detected_encoding(listing, scratch, code_pages)

        files = listing.files
        snapshot = _snapshot_lines(listing, scratch, skip_empty)
        if needs_detection and listing.encodings - WIDE_CHARSETS:
            files, snapshot = _apply_encoding_fallback(
                listing, snapshot, scratch, skip_empty
            )

        offset = F.col("offset")
        failed_df = (
            snapshot.filter(offset.isNull())
            .select("file_id", F.lit("unreadable").alias("failure"))
            .distinct()
        )
        problem = F.coalesce("problem", "failure").alias("problem")
        files = files.join(failed_df, "file_id", "left").select(
            "file_id", problem, "charset", "confidence"
        )
        return cls(
            number_chunked_rows(snapshot, ["file_id"], "line_no").select(
                "file_id", "line_no", "raw_line"
            ),
            files,
        )


def _snapshot_lines(
    listing: ListedFiles, scratch: Location, skip_empty: bool
) -> DataFrame:
    raw_line = F.col("raw_line")
    lines = _transcode_lines(listing.scan(), listing).withColumn(
        "raw_line", strip_bom(raw_line, F.col("offset") == 0)
    )
    if skip_empty:
        lines = lines.filter(raw_line.isNull() | ~raw_line.isin(b"", b"\r"))
    return scratch.pin(
        lines.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
    )


def _transcode_lines(lines: DataFrame, listing: ListedFiles) -> DataFrame:
    if not listing.encodings:
        return lines
    joined_df = lookup_join(
        lines,
        listing.files.select("file_id", "encoding"),
        ["file_id"],
        max_entries=listing.count,
    )
    utf8_line = evaluate_once(
        as_utf8(F.col("raw_line"), F.col("encoding"), listing.encodings)
    )
    return joined_df.withColumn("raw_line", utf8_line).drop("encoding")


def _with_detected_encoding(
    listing: ListedFiles, scratch: Location, code_pages: Collection[str] | None
) -> ListedFiles:
    """Replace the ``detect`` placeholder with the detected encoding.

    A detected code page is provisional (``on_trial``) until every line has been decoded.
    """
    charset = F.col("charset")
    is_unknown = F.col("encoding").eqNullSafe(DETECT)
    unknown_files = listing.files.filter(is_unknown).drop("charset", "confidence")
    lines = scratch.pin(
        replace(listing, files=unknown_files)
        .scan()
        .dropna()
        .withColumnRenamed("offset", "line_no")
    )
    detections = unknown_files.join(
        detect_charsets(lines, code_pages, strict_utf8=True), "file_id", "left"
    )
    encoding = F.when(~charset.isin(*_PASSTHROUGH_ENCODINGS), charset)
    detected_files = detections.withColumns(
        {"encoding": encoding, "on_trial": ~encoding.isin(*WIDE_CHARSETS)}
    )
    declared_files = listing.files.filter(~is_unknown).withColumn(
        "on_trial", F.lit(False)
    )
    return ListedFiles.store(
        listing.folder, declared_files.unionByName(detected_files), scratch
    )


def _apply_encoding_fallback(
    listing: ListedFiles, snapshot: DataFrame, scratch: Location, skip_empty: bool
) -> tuple[DataFrame, DataFrame]:
    """Re-read files as Windows-1252 if their detected code page failed to decode any line.

    Returns the updated file metadata and snapshot.
    """
    failed_ids = (
        snapshot.filter(F.col("raw_line").isNull() & F.col("offset").isNotNull())
        .select("file_id")
        .distinct()
    )
    fallback = {
        "encoding": F.lit(None).cast("string"),
        "charset": F.lit(DEFAULT_CODE_PAGE),
        "confidence": F.lit(0.0),
    }
    misdetected_files = listing.files.filter("on_trial").join(
        failed_ids, "file_id", "left_semi"
    )
    to_retry = ListedFiles.store(
        listing.folder, misdetected_files.withColumns(fallback), scratch
    )
    if not to_retry.count:
        return listing.files, snapshot

    def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
        return lookup_join(
            old, to_retry.files, ["file_id"], "left_anti", max_entries=to_retry.count
        ).unionByName(new)

    return upsert(listing.files, to_retry.files), upsert(
        snapshot, _snapshot_lines(to_retry, scratch, skip_empty)
    )
