"""Process headerless delimited files in a single query plan, regardless of delimiter, encoding and rules.

A feed is described by a row of *specs* and consists of *lines* (``file_id``, ``line_no``, ``raw_line``). It is
decoded as UTF-8, or entirely as Windows-1252 if any line is not valid UTF-8. Its *rows* are its non-empty lines,
and the first row sets its width. File statistics are aggregated and joined back, so no task needs a whole file.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.cleaning import clean
from cloakroom.functions.delimited import (
    SEPARATOR,
    delimiter_pattern,
    field_count,
    has_line_break,
)
from cloakroom.functions.encoding import (
    decode_line,
    decode_windows_1252,
    is_ascii,
    is_utf8,
    line_content,
)
from cloakroom.functions.evaluation import evaluate_once
from cloakroom.keys import LINE_KEY, REQUEST_KEY
from cloakroom.operators.lookup import select_hot_key_hashes, lookup_join
from cloakroom.operators.tables import union_batches
from cloakroom.providers.base import TokenProvider
from cloakroom.rules import TOKENIZE
from cloakroom.session import local_table, get_max_task_rows
from cloakroom.sinks.text_files import PART_COLUMN, TextSize, partition_by_range
from cloakroom.storage import (
    Location,
    checkpoint,
    checkpoint_with_count,
    observe_metrics,
)

RULE_ARRAY_COLUMNS = ("col_position", "tokengroup", "tokentemplate", "dtype")

_READ_STATUS_SCHEMA = (
    "file_id bigint, problem string, charset string, confidence double"
)
# Maximum partition size relative to the mean. Spark's range partitioning (100 samples each) has similar skew.
_MAX_SKEW_RATIO = 1.2


def profile_encodings(lines: DataFrame) -> DataFrame:
    """Return each file's size, non-ASCII and invalid line counts, and inferred ``encoding``."""
    raw = F.col("raw_line")
    counts = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length(raw)).alias("byte_count"),
        F.count_if(~is_ascii(raw)).alias("non_ascii_lines"),
        F.count_if(~is_utf8(raw)).alias("invalid_lines"),
    )
    encoding = F.when(F.col("invalid_lines") > 0, "windows-1252").when(
        F.col("non_ascii_lines") > 0, "utf-8"
    )
    return counts.withColumn("encoding", encoding.otherwise("ascii"))


def transcode(lines: DataFrame) -> DataFrame:
    """Decode all lines, including empty ones, setting ``used_fallback`` on every line of a Windows-1252 file."""
    files, file_count = checkpoint_with_count(
        lines.groupBy("file_id").agg(
            F.min("line_no").alias("first_line_no"), _needs_fallback()
        )
    )
    decoded = lookup_join(
        lines, files, ["file_id"], "inner", max_entries=file_count
    ).withColumn("line", _text())
    return decoded.select("file_id", "line_no", "line", "used_fallback")


@dataclass(frozen=True)
class Feeds:
    """Lines together with the ``layout`` of their files.

    The layout has one row per spec. It extends the spec's columns with ``rows_in``, ``width``, ``too_wide``, the
    bound ``rules``, a content ``checksum``, and the ``status`` that determines whether the file can be tokenized.
    Tokenization splits a file into at most ``max_pieces`` records: for each line number, the line and a value per rule.
    """

    lines: DataFrame
    layout: DataFrame
    file_count: int

    @classmethod
    def measure(
        cls,
        specs: DataFrame,
        lines: DataFrame,
        *,
        as_read: DataFrame | None = None,
        file_count: int | None = None,
    ) -> Feeds:
        """Infer the layout in one pass over the bytes.

        ``as_read`` holds each file's read status (``problem``, ``charset`` and ``confidence``) and implies that the
        reader already stripped byte-order marks. Pass ``file_count`` if the number of specs is already known.
        """
        if file_count is None:
            file_count = specs.count()
        if as_read is None:
            files = specs.join(
                lines.groupBy("file_id").agg(F.min("line_no").alias("first_line_no")),
                "file_id",
                "left",
            )
            as_read = local_table(specs.sparkSession, [], _READ_STATUS_SCHEMA)
        else:
            files = specs.withColumn("first_line_no", F.lit(None).cast("bigint"))
        file_metadata = files.select("file_id", "delimiter", "first_line_no")
        profiles = _profile_files(
            lookup_join(
                lines, file_metadata, ["file_id"], "inner", max_entries=file_count
            )
        )
        status = (
            F.when(F.col("rows_in").isNull(), "missing")
            .when(F.col("undecodable"), "undecodable")
            .when(F.col("rows_in") == 0, "empty")
            .when(F.col("too_wide"), "too_wide")
            .when(F.exists("rules", lambda rule: rule["verdict"] != "ok"), "bad_rule")
            .otherwise("ok")
        )
        layout = (
            specs.join(profiles, "file_id", "left")
            .join(as_read, "file_id", "left")
            .withColumns(
                {
                    "rules": _bind_rules(),
                    "pattern": delimiter_pattern(F.col("delimiter")),
                }
            )
            .withColumns(
                {
                    "status": F.coalesce("problem", status),
                    "rows_in": F.coalesce("rows_in", F.lit(0)),
                }
            )
            .withColumn(
                "max_pieces",
                F.greatest("span", "rows_in")
                * F.greatest(F.size("rules") + 1, F.lit(1)),
            )
        )
        return cls(lines, checkpoint(layout.drop("problem")), file_count)

    def only(self, condition: Column) -> Feeds:
        """Filter to the files whose layout matches ``condition``."""
        return replace(self, layout=self.layout.filter(condition))

    def accepted(self) -> Feeds:
        return self.only(F.col("status") == "ok")

    def rows(self) -> DataFrame:
        """Return each non-empty line with its decoded ``line``, its ``fields`` and its file's layout."""
        return (
            lookup_join(
                self.lines,
                self.layout,
                ["file_id"],
                "inner",
                max_entries=self.file_count,
            )
            .filter(F.octet_length(_current_line_content()) > 0)
            .withColumn("line", evaluate_once(_text()))
            .withColumn("fields", F.split("line", F.col("pattern")))
        )

    def table(self) -> DataFrame:
        """Return the rows of well-formed files, padded to ``width`` fields, with empty fields as null."""
        fields = F.transform(_padded_fields(), lambda field: F.when(field != "", field))
        return (
            self.only(~is_malformed())
            .rows()
            .select("file_id", "line_no", fields.alias("fields"))
        )

    def sensitive_values(self) -> DataFrame:
        """Return the non-empty cleaned ``data`` of every field covered by a rule, with its token group and template.

        ``slot`` is the zero-based index of the rule within its file, in field order.
        """
        exploded = self.rows().select(
            *LINE_KEY, "fields", F.posexplode("rules").alias("slot", "rule")
        )
        return _clean_fields(
            exploded.withColumn(
                "field", F.get("fields", F.col("rule.col_position") - 1)
            )
        )

    def tokenized(
        self,
        provider: TokenProvider,
        max_rules: int,
        size: TextSize,
        scratch: Location,
        max_fragments: float | None = None,
    ) -> DataFrame:
        """Tokenize each row, returning its output ``line``, a ``writable`` flag and any ``unresolved`` positions.

        ``max_rules`` is the largest rule count of any file, and ``size`` is the total size of all files. Lines are
        split once and materialized in ``scratch``, and only sensitive values are sent to the provider. A single
        shuffle of the lines both groups them with their tokens and range-partitions the output.

        ``max_fragments`` is the sum of the layout's ``max_pieces``. If the count of lines and tokens is close to it,
        line numbers give the partition boundaries; with many unused numbers or blank values, boundaries are sampled.
        """
        rows = self.rows().withColumn("fields", evaluate_once(_padded_fields()))
        split_cols = [
            _passthrough_segments(max_rules).alias("stretches"),
            _rule_fields(max_rules).alias("sensitive"),
        ]
        split_lines = scratch.pin(rows.select(*LINE_KEY, "width", *split_cols))
        values = _clean_fields(split_lines.select(*LINE_KEY, F.inline("sensitive")))
        tokens, token_count = _tokens(values, provider, scratch)

        fragments = union_batches([split_lines.drop("sensitive"), tokens])
        sort_keys = ["file_id", "line_no"]
        is_dense = max_fragments is not None and max_fragments <= _MAX_SKEW_RATIO * (
            size.lines + token_count
        )
        if is_dense and self.file_count <= get_max_task_rows(fragments.sparkSession):
            by_line = partition_by_range(
                self._with_progress(fragments), sort_keys, size, progress="progress"
            ).groupBy(*sort_keys, PART_COLUMN)
        else:
            by_line = partition_by_range(fragments, sort_keys, size).groupBy(*sort_keys)

        def collect_by_slot(value: Column) -> Column:
            return F.array(
                *[
                    F.max(F.when(F.col("slot") == slot, value))
                    for slot in range(max(max_rules, 1))
                ]
            )

        aggregated = by_line.agg(
            F.max("width").alias("width"),
            F.max("stretches").alias("stretches"),
            collect_by_slot(F.col("token")).alias("tokens"),
            F.array_compact(
                collect_by_slot(F.when(F.col("token").isNull(), F.col("col_position")))
            ).alias("unresolved"),
        )
        interleaved = [
            F.get(name, slot)
            for slot in range(max_rules + 1)
            for name in ("stretches", "tokens")
        ]
        line = F.col("line")
        writable = (field_count(line, SEPARATOR) == F.col("width")) & ~has_line_break(
            line
        )
        reassembled = aggregated.withColumn("line", F.concat_ws("", *interleaved))
        return reassembled.select(
            "file_id", "line_no", "line", writable.alias("writable"), "unresolved"
        )

    def _with_progress(self, fragments: DataFrame) -> DataFrame:
        """Add ``progress``, the cumulative fraction of ``max_pieces`` in preceding files and line numbers."""
        # The file list fits in a single partition, so neither the aggregation nor the windows need a shuffle.
        aggregations = [
            F.max(name).alias(name) for name in ("first_row_no", "span", "max_pieces")
        ]
        files = self.layout.coalesce(1).groupBy("file_id").agg(*aggregations)
        file_weight = F.col("max_pieces")
        offset = F.sum(file_weight).over(Window.orderBy("file_id")) - file_weight
        total = F.sum(file_weight).over(Window.partitionBy())
        file_ranges = files.withColumns(
            {"start": offset / total, "share": file_weight / total}
        )
        progress = F.col("start") + F.col("share") * (
            F.col("line_no") - F.col("first_row_no")
        ) / F.col("span")
        joined = lookup_join(
            fragments, file_ranges, ["file_id"], max_entries=self.file_count
        )
        return joined.select(
            *fragments.columns, F.coalesce(progress, F.lit(0)).alias("progress")
        )


def is_malformed() -> Column:
    """Return whether a file in the layout cannot be parsed as a table, regardless of its rules."""
    return F.col("status").isin(
        "bad_path", "bad_encoding", "unreadable", "undecodable", "too_wide"
    )


def _clean_fields(fields: DataFrame) -> DataFrame:
    """Clean each ``field`` into ``data`` according to its ``rule``, dropping empty results."""
    rule_cols = ["slot", "rule.col_position", "rule.tokengroup", "rule.tokentemplate"]
    data = evaluate_once(clean(F.col("field"), F.col("rule.dtype")))
    return fields.select(*LINE_KEY, *rule_cols, data.alias("data")).dropna(
        subset="data"
    )


def _tokens(
    values: DataFrame, provider: TokenProvider, scratch: Location
) -> tuple[DataFrame, int]:
    """Return ``values`` with the request columns replaced by a ``token``, along with the row count.

    Requests are counted during deduplication, so detecting hot keys needs no extra pass over the values.
    """
    resolved = provider.resolve(values.groupBy(*REQUEST_KEY).count(), TOKENIZE)
    resolved, metrics = observe_metrics(
        resolved, F.sum("count").alias("all"), F.max("count").alias("most")
    )
    token_lookup, entry_count = scratch.pin_counted(resolved)
    max_task_rows = get_max_task_rows(values.sparkSession)
    hot_keys = []
    if entry_count > max_task_rows and metrics.get["most"] > max_task_rows // 2:
        key_counts = token_lookup.withColumns(
            {"key_no": F.lit(0), "hash": F.xxhash64(*REQUEST_KEY)}
        )
        [hot_keys] = select_hot_key_hashes(key_counts, 1, max_task_rows // 2)
    tokens = lookup_join(
        values,
        token_lookup.drop("count"),
        REQUEST_KEY,
        hot_keys=hot_keys,
        max_entries=entry_count,
    )
    return tokens.drop(*REQUEST_KEY), metrics.get["all"] or 0


def _passthrough_segments(max_rules: int) -> Column:
    """Return the output text before, between and after the ``fields`` that have a rule, including separators."""
    positions = [
        F.lit(0),
        *[F.get("rules", slot)["col_position"] for slot in range(max_rules + 1)],
    ]
    segments = []
    for prev_pos, next_pos in pairwise(positions):
        passthrough = F.slice(
            "fields", prev_pos + 1, F.coalesce(next_pos - 1, "width") - prev_pos
        )
        segment = F.concat_ws(
            SEPARATOR,
            F.when(prev_pos > 0, ""),
            passthrough,
            F.when(next_pos.isNotNull(), ""),
        )
        segments.append(F.when(prev_pos.isNotNull(), segment))
    return F.array(*segments)


def _rule_fields(max_rules: int) -> Column:
    """Return an array of structs holding each ``rule`` with its ``slot`` and ``field``."""
    rules = [F.get("rules", slot).alias("rule") for slot in range(max(max_rules, 1))]
    return F.array(
        *[
            F.struct(
                F.lit(slot).alias("slot"),
                rule,
                F.get("fields", rule["col_position"] - 1).alias("field"),
            )
            for slot, rule in enumerate(rules)
        ]
    )


def _current_line_content() -> Column:
    return line_content(F.col("raw_line"), F.col("line_no") == F.col("first_line_no"))


def _text() -> Column:
    return decode_line(_current_line_content(), F.col("used_fallback"))


def _needs_fallback() -> Column:
    return F.bool_or(~is_utf8(F.col("raw_line"))).alias("used_fallback")


def _padded_fields() -> Column:
    return F.concat(
        "fields", F.array_repeat(F.lit(""), F.col("width") - F.size("fields"))
    )


def _profile_files(lines: DataFrame) -> DataFrame:
    """Compute the encoding, row count, width, checksum and row number ``span`` of each file that has lines.

    The encoding is only known after all lines are read, so fields are counted under both encodings. The counts can
    differ only for a non-ASCII delimiter, so the fallback count is evaluated only in that case.
    """
    content = F.col("content")
    delimiter = F.col("delimiter")
    with_field_counts = (
        lines.withColumn("content", _current_line_content())
        .withColumn(
            "as_utf8",
            F.when(
                F.octet_length(content) > 0,
                field_count(content.cast("string"), delimiter),
            ),
        )
        .withColumn(
            "as_fallback",
            F.when(
                is_ascii(delimiter) | F.col("as_utf8").isNull(), F.col("as_utf8")
            ).otherwise(field_count(decode_windows_1252(content), delimiter)),
        )
    )
    row_no = F.when(F.col("as_utf8").isNotNull(), F.col("line_no"))
    profiles = with_field_counts.groupBy("file_id", "first_line_no").agg(
        _needs_fallback(),
        F.bool_or(F.col("raw_line").isNull()).alias("undecodable"),
        F.count("as_utf8").alias("rows_in"),
        F.min(row_no).alias("first_row_no"),
        (F.max(row_no).cast("decimal(20)") - F.min(row_no) + 1)
        .cast("double")
        .alias("span"),
        F.sum(F.octet_length("raw_line")).alias("byte_count"),
        F.bit_xor(F.xxhash64("line_no", "raw_line")).alias("checksum"),
        *[
            F.struct(
                F.min_by(count_col, row_no).alias("first"),
                F.max(count_col).alias("widest"),
            ).alias(count_col)
            for count_col in ("as_utf8", "as_fallback")
        ],
    )
    field_counts = F.when(F.col("used_fallback"), F.col("as_fallback")).otherwise(
        F.col("as_utf8")
    )
    width_cols = {
        "width": field_counts["first"],
        "too_wide": field_counts["widest"] > field_counts["first"],
    }
    return profiles.withColumns(width_cols).drop("as_utf8", "as_fallback")


def _bind_rules() -> Column:
    """Zip a spec's parallel arrays into rules sorted by field position, each with a ``rule_no`` and ``verdict``."""

    def bind(rule: Column, index: Column) -> Column:
        position = rule["col_position"]
        is_incomplete = F.greatest(
            *[rule[name].isNull() for name in RULE_ARRAY_COLUMNS]
        )
        status = (
            F.when(is_incomplete, "incomplete")
            .when(F.array_position("col_position", position) <= index, "repeated")
            .when(F.col("width").isNull(), "no_rows")
            .when(~position.between(1, F.col("width")), "out_of_range")
            .otherwise("ok")
        )
        return rule.withField("rule_no", index + 1).withField("verdict", status)

    return F.sort_array(F.transform(F.arrays_zip(*RULE_ARRAY_COLUMNS), bind))
