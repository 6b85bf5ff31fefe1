"""Remove near-duplicate lines by edit distance, using a deletion-neighbourhood join.

Two lines are within *k* edits if and only if deleting at most one character from each at the same *k* positions yields
the same variant (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). A variant's hash key
includes those positions, so all lines with the same key are within *k* edits of each other. Each line is therefore
verified only against the earliest line in its group, which avoids an all-pairs comparison.

A line has more variants than characters, so variants that provably cannot match are pruned, at any line length:

1. Exact duplicates are removed, keeping the first occurrence.
2. *k* edits leave one of *k* + 1 segments intact, so a line that shares no segment with another has no near-duplicate.
3. Whole blocks are deleted first. Single characters are deleted only from blocks whose deletion produced a match.

The implementation is pure Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import evaluate_once
from cloakroom.llm.columns import (
    WORD_PATTERN,
    document_key,
    find_hot_document_keys,
    own,
    restore_columns,
    stash_columns,
)
from cloakroom.llm.scratch import store
from cloakroom.operators.lookup import lookup_join
from cloakroom.storage import Location, shared_folder

_LINE_END = "\n"


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Drop each line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Lines are ordered by ``doc_id``, then by line number. They are compared against all input lines, including those
    that are themselves removed. Blank lines are always kept. ``text`` is replaced with the remaining lines, and two
    columns are added: ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line numbers). The cost
    grows steeply with ``max_edits``.

    Every input row is returned. A null text stays null and has no lines; an empty text has one. Lines are never
    truncated. Rows with the same id and text are treated as one document and get the same result. Different texts with
    the same id are ordered by hash, and null ids sort last. Empty input produces empty output. Other columns are
    preserved unless their names collide with an added column.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.select(document_key().alias("document"), "text")
    hot_keys = find_hot_document_keys(docs)
    with shared_folder(docs.sparkSession).staging() as staging_dir:
        unique_lines = store(_first_occurrences(texts, max_edits), staging_dir)
        if max_edits:
            candidates = store(
                _get_lines_at_positions(
                    texts,
                    _filter_by_shared_segment(unique_lines, staging_dir),
                    hot_keys,
                ),
                staging_dir,
            )
            unique_lines = unique_lines.join(
                _find_near_duplicate_lines(candidates, max_edits, staging_dir),
                "place",
                "left_anti",
            )
        retained_lines = store(_line_numbers_by_document(unique_lines))
    return _keep_lines(
        lookup_join(
            stash_columns(docs, document=document_key()),
            retained_lines,
            ["document"],
            hot_keys=hot_keys,
        )
    )


def _first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first position (``place``) and segment keys (``segments``) of each distinct non-blank line."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", _LINE_END)).alias("line_no", "line")
    )
    hashed_lines = lines.filter(F.col("line").rlike(WORD_PATTERN)).select(
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(1), "line").alias("second_hash"),
        F.struct("document", "line_no").alias("place"),
        _segment_keys(F.col("line"), max_edits).alias("segments"),
    )
    first_occurrence = F.min(F.struct("place", "segments")).alias("first")
    return (
        hashed_lines.groupBy("hash", "second_hash")
        .agg(first_occurrence)
        .select("first.*")
    )


def _segment_keys(line: Column, max_edits: int) -> Column:
    """Hash ``max_edits + 1`` equal-sized segments per variant length, at every offset deletions can shift them to."""
    keys = []
    for num_deletions in range(max_edits + 1):
        segment_size = ((F.length(line) - num_deletions) / (max_edits + 1)).cast("int")
        keys += [
            F.xxhash64(F.lit(0), F.left(line, segment_size)),
            F.xxhash64(F.lit(max_edits), F.right(line, segment_size)),
        ]
        keys += [
            F.xxhash64(
                F.lit(segment),
                F.substring(line, segment * segment_size + shift + 1, segment_size),
            )
            for segment in range(1, max_edits)
            for shift in range(num_deletions + 1)
        ]
    return F.array_distinct(F.array(*keys))


def _filter_by_shared_segment(
    unique_lines: DataFrame, staging_dir: Location
) -> DataFrame:
    return _filter_by_shared_key(
        unique_lines.select("place", F.explode("segments").alias("key")), staging_dir
    )


def _filter_by_shared_key(df: DataFrame, staging_dir: Location) -> DataFrame:
    """Keep rows whose ``key`` occurs at more than one position (``place``)."""
    position_hash = F.xxhash64("place")
    keys = df.groupBy("key").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("shared")
    )
    shared_keys = store(keys.filter("shared").select("key"), staging_dir)
    return lookup_join(
        df, shared_keys, ["key"], "left_semi", max_entries=shared_keys.count()
    )


def _line_numbers_by_document(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _get_lines_at_positions(
    texts: DataFrame, positions: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Return one ``line`` per position (``place``), even if its document has duplicate rows."""
    matched_docs = lookup_join(
        texts,
        _line_numbers_by_document(positions),
        ["document"],
        "inner",
        hot_keys=hot_keys,
    )
    split_docs = matched_docs.select(
        "document", "line_nos", evaluate_once(F.split("text", _LINE_END)).alias("lines")
    )
    selected_lines = F.transform(
        "line_nos",
        lambda i: F.struct(i.alias("line_no"), F.get("lines", i).alias("line")),
    )
    unique_docs = split_docs.select(
        "document", selected_lines.alias("picked")
    ).dropDuplicates(["document"])
    return unique_docs.select("document", F.inline("picked")).select(
        F.struct("document", "line_no").alias("place"), "line"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, staging_dir: Location
) -> DataFrame:
    """Return the positions of the distinct ``lines`` that are within ``max_edits`` edits of an earlier line."""
    block_size = F.col("block")
    sized_lines = lines.select(
        "place",
        F.col("line").alias("rest"),
        _block_sizes(F.length("line"), max_edits).alias("block"),
    )
    widths = [block_size + extra for extra in range(max_edits + 1)]
    block_variants = store(
        _generate_deletion_variants(
            sized_lines.withColumn("key", block_size), max_edits, block_size, widths
        ),
        staging_dir,
    )
    candidate_blocks = _filter_by_shared_key(
        block_variants, staging_dir
    ).withColumnsRenamed({"deleted": "rest", "intact": "common"})
    char_variants = _generate_deletion_variants(
        candidate_blocks, max_edits, F.lit(1), [F.lit(0), F.lit(1)]
    ).select("key", "place", "common")

    position_bounds = char_variants.groupBy("key").agg(
        F.min("place").alias("earlier"), F.max("place").alias("latest")
    )
    matches = char_variants.join(
        position_bounds.filter(F.col("earlier") != F.col("latest")), "key"
    )
    matches = matches.filter(F.col("place") != F.col("earlier")).groupBy(
        "place", "earlier"
    )
    candidate_pairs = store(matches.agg(F.max("common").alias("common")), staging_dir)

    line_pairs = lookup_join(
        candidate_pairs, lines.toDF("earlier", "earlier_line"), ["earlier"], "inner"
    ).join(lines, "place")
    return line_pairs.filter(
        _is_within_edit_distance(
            max_edits, F.col("line"), F.col("earlier_line"), F.col("common")
        )
    ).select("place")


def _is_within_edit_distance(
    max_edits: int, left: Column, right: Column, affix_lengths: Column
) -> Column:
    """Verify the edit distance. Levenshtein is quadratic, so check the presumed common prefix and suffix by equality."""
    prefix_len = affix_lengths["head"]
    suffix_len = affix_lengths["tail"]
    trimmed_lines = [
        F.substring(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        for line in (left, right)
    ]
    affixes_match = (F.left(left, prefix_len) == F.left(right, prefix_len)) & (
        F.right(left, suffix_len) == F.right(right, suffix_len)
    )
    return affixes_match & (F.levenshtein(*trimmed_lines, max_edits) >= 0)


def _block_sizes(length: Column, max_edits: int) -> Column:
    """Emit a power-of-two block size near ``sqrt(length)``, plus any size a shorter near-duplicate would use."""
    exponents = [
        F.ceil(F.log2(F.greatest(length - num_deletions, F.lit(1))) / 2).cast("int")
        for num_deletions in range(max_edits + 1)
    ]
    return F.explode(
        F.array_distinct(
            F.array(*[F.pow(2, exponent).cast("int") for exponent in exponents])
        )
    )


def _generate_deletion_variants(
    df: DataFrame, num_deletions: int, stride: Column, widths: Sequence[Column]
) -> DataFrame:
    """Generate a row for each way to delete ``num_deletions`` substrings from ``rest``.

    Each deletion has one of the given ``widths``, and start offsets advance in steps of ``stride``. The remaining
    substrings are hashed into ``key``. ``deleted`` holds the deleted ones, each terminated by a newline that later
    deletions cannot include. ``intact`` holds the lengths of the unchanged prefix and suffix.
    """
    df = df.withColumns({"deleted": F.lit(""), "head": F.lit(None)})
    for _ in range(num_deletions):
        df = df.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length("rest"), stride))
        )
        prefix_updates = {
            "key": F.xxhash64("key", F.left("rest", "at")),
            "rest": F.substr("rest", F.col("at") + 1),
        }
        df = df.withColumns({**prefix_updates, "head": F.coalesce("head", "at")})
        df = df.withColumn("width", F.explode(F.array(*widths)))
        deleted_text = F.left("rest", "width")
        df = df.filter(~deleted_text.contains(_LINE_END)).withColumns(
            {
                "deleted": F.concat("deleted", deleted_text, F.lit(_LINE_END)),
                "rest": F.substr("rest", F.col("width") + 1),
            }
        )
    affix_lengths = F.struct("head", F.length("rest").alias("tail"))
    return df.withColumns(
        {"key": F.xxhash64("key", "rest"), "intact": affix_lengths}
    ).drop("rest", "at", "width", "head")


def _keep_lines(df: DataFrame) -> DataFrame:
    """Restore the stashed columns, keeping only blank lines and those listed in ``line_nos`` in each text."""
    df = df.withColumn(
        "lines", evaluate_once(F.coalesce(F.split(own("text"), _LINE_END), F.array()))
    )
    non_blank_line_nos = F.array_compact(
        F.transform("lines", lambda line, i: F.when(line.rlike(WORD_PATTERN), i))
    )
    df = df.withColumn(
        "removed",
        evaluate_once(
            F.array_except(non_blank_line_nos, F.coalesce("line_nos", F.array()))
        ),
    )
    retained_line_nos = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda i: F.get("lines", i)), _LINE_END
    )
    text = F.when(F.size("removed") == 0, own("text")).otherwise(deduplicated_text)
    return restore_columns(
        df, text=text, n_lines=F.size("lines"), removed_lines=F.col("removed")
    )
