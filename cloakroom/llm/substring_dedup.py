"""Remove passages that occur earlier in the corpus, using prefix doubling.

A window of words can repeat only if both its halves do, so only the shortest windows are compared exhaustively.
Adjacent repeated windows are merged into windows of twice the length, and so on until no candidates remain. A longer
window's hash (the ``name`` field) is computed from the hashes of its halves (Karp, Miller and Rosenberg, "Rapid
identification of repeated patterns in strings, trees and arrays", 1972), so later levels never read the text.

Before every shuffle, each task marks its local duplicates and partitions only the first occurrence by window hash.
This avoids skew, even for a passage that appears in a third of all documents.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf
from cloakroom.llm.columns import (
    WORD_PATTERN,
    document_key,
    own,
    restore_with_struct_fields,
    stash_columns,
    text_bytes,
)
from cloakroom.llm.packets import PacketShuffler
from cloakroom.llm.scratch import get_shuffle_partitions, store
from cloakroom.llm.words import (
    combine_hashes,
    mix_hash64,
    iter_chunk_slices,
    window_hashes,
    word_hashes,
)
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.ordering import number_rows
from cloakroom.session import local_table
from cloakroom.storage import Location, shared_folder

# ``check`` holds part of the first half's hash, which makes the collision risk for long windows negligible.
_WINDOW_DTYPE = np.dtype(
    [("name", "u8"), ("doc", "i8"), ("start", "i4"), ("check", "u2"), ("state", "u2")]
)
_REPEATED, _SEEN_EARLIER = 1, 2
_SPANS_SCHEMA = "doc bigint, spans array<struct<start: int, stop: int>>"
_WORD_AND_SPACE_PATTERN = (WORD_PATTERN + r"[\x20\x09-\x0D]*").encode()


@dataclass(frozen=True)
class PrefixDoublingConfig:
    """Performance settings for prefix doubling. They do not affect the result.

    The first level uses windows of at most ``first_words`` words. A task holds the windows for about ``group_bytes``
    of text at a time and shuffles them to at most ``fan_out`` groups.
    """

    first_words: int = 6
    group_bytes: int = 4 << 20
    fan_out: int = 1024


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    config: PrefixDoublingConfig = PrefixDoublingConfig(),
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower position in the same document. Duplicates are
    detected on the original input, before any removal. Words are removed from ``text`` with their trailing whitespace.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open ranges of word indices).

    All rows are returned. Null text stays null and, like empty text, has no words. Long texts are not truncated. Rows
    with the same id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input yields empty output. Other columns are preserved unless their
    names conflict with an added column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    keyed_docs, texts, shuffler = _prepare_corpus(docs, config)
    with shared_folder(spark).staging() as staging_dir:
        levels = _iter_doubling_levels(texts, shuffler, window, config, staging_dir)
        candidates = next(
            (windows for length, windows in levels if length == window), None
        )
        if candidates is None:
            spans = local_table(spark, [], _SPANS_SCHEMA)
        else:
            duplicates = shuffler.regroup(
                candidates, _filter_seen_earlier, _document_partition_key
            )
            spans = store(
                shuffler.reduce(
                    duplicates, partial(_covered_spans, length=window), _SPANS_SCHEMA
                )
            )

    cleaned = arrow_batch_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )(own("text").cast("binary"), "spans")
    joined = lookup_join(keyed_docs, spans.hint("shuffle_hash"), ["doc"])
    results = F.struct("cut.*", F.coalesce("spans", F.array()).alias("removed_spans"))
    return restore_with_struct_fields(joined.withColumn("cut", cleaned), results)


def find_longest_repeats(
    docs: DataFrame, config: PrefixDoublingConfig = PrefixDoublingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``repeat_words`` for each document with a repeated passage, to help choose a window size.

    The longest repeated passage has at least ``repeat_words`` words and fewer than twice as many. Nulls and duplicate
    rows are handled as in :func:`remove_repeated_passages`.
    """
    spark = docs.sparkSession
    _, texts, shuffler = _prepare_corpus(docs, config)
    level_results = [local_table(spark, [], "doc bigint, repeat_words int")]
    with shared_folder(spark).staging() as staging_dir:
        for length, candidates in _iter_doubling_levels(
            texts, shuffler, config.first_words, config, staging_dir
        ):
            docs_with_repeats = shuffler.reduce(
                candidates, _documents_with_repeats, "doc bigint"
            )
            level_results.append(
                docs_with_repeats.withColumn("repeat_words", F.lit(length))
            )
        repeat_lengths = reduce(DataFrame.union, level_results).join(texts, "doc")
        return store(
            repeat_lengths.groupBy("doc_id").agg(
                F.max("repeat_words").alias("repeat_words")
            )
        )


def _prepare_corpus(
    docs: DataFrame, config: PrefixDoublingConfig
) -> tuple[DataFrame, DataFrame, PacketShuffler]:
    """Return the rows with their columns stashed, the distinct (id, text) pairs, and a shuffler sized for the corpus.

    Both DataFrames have ``doc``, a numeric document sort key. It equals ``doc_id`` if all ids are unique and non-null.
    """
    id_stats = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size")
    )
    num_invalid_ids, total_bytes = id_stats.agg(
        F.count_if((F.col("rows") > 1) | F.col("doc_id").isNull()), F.sum("size")
    ).first()
    keyed_docs = (
        _number_documents(docs)
        if num_invalid_ids
        else stash_columns(docs, doc=F.col("doc_id").cast("bigint"))
    )
    texts = keyed_docs.select(
        "doc", own("doc_id").alias("doc_id"), own("text").alias("text")
    )
    num_groups = max(
        get_shuffle_partitions(docs), (total_bytes or 0) // config.group_bytes
    )
    shuffler = PacketShuffler.for_groups(_WINDOW_DTYPE, num_groups, config.fan_out)
    return (
        keyed_docs,
        texts.dropDuplicates(["doc"]) if num_invalid_ids else texts,
        shuffler,
    )


def _number_documents(docs: DataFrame) -> DataFrame:
    keyed_docs = stash_columns(docs, document=document_key())
    doc_numbers = number_rows(
        keyed_docs.select("document").distinct(), ["document"], "doc", store=store
    )
    return lookup_join(keyed_docs, doc_numbers, ["document"], "inner")


def _iter_window_lengths(target_length: int, max_initial_length: int) -> Iterator[int]:
    """Generate doubling lengths indefinitely, including ``target_length``. Halves of odd lengths overlap by a word."""
    lengths = [target_length]
    while lengths[-1] > max_initial_length:
        lengths.append((lengths[-1] + 1) // 2)
    return itertools.chain(
        reversed(lengths), (target_length << level for level in itertools.count(1))
    )


def _iter_doubling_levels(
    texts: DataFrame,
    shuffler: PacketShuffler,
    target_length: int,
    config: PrefixDoublingConfig,
    staging_dir: Location,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its candidate windows, grouped by hash, until no window repeats."""
    lengths = _iter_window_lengths(target_length, config.first_words)
    length = next(lengths)
    # A window's partition depends on the other windows in its batch, so a retried task must see the same row order.
    texts = texts.select("doc", text_bytes().alias("text")).sortWithinPartitions("doc")
    candidates = shuffler.group(
        texts,
        partial(_generate_windows, length=length, size=config.group_bytes),
        _name_partition_key,
    )
    for next_length in lengths:
        yield length, candidates
        repeated = store(
            shuffler.regroup(candidates, _filter_repeated, _document_partition_key),
            staging_dir,
        )
        if repeated.isEmpty():
            return
        candidates = shuffler.regroup(
            repeated,
            partial(_extend_windows, shift=next_length - length),
            _name_partition_key,
        )
        length = next_length


def _generate_windows(
    batch: pa.RecordBatch, length: int, size: int
) -> Iterator[np.ndarray]:
    for row_slice in iter_chunk_slices(batch["text"], size):
        hashes_per_doc = [
            word_hashes(text.as_py().split()) for text in batch["text"][row_slice]
        ]
        word_counts = np.array([len(hashes) for hashes in hashes_per_doc])
        starts = np.arange(word_counts.sum()) - np.repeat(
            np.cumsum(word_counts) - word_counts, word_counts
        )
        valid_indices = np.flatnonzero(
            starts <= np.repeat(word_counts - length, word_counts)
        )
        windows = np.zeros(len(valid_indices), _WINDOW_DTYPE)
        windows["name"] = window_hashes(np.concatenate(hashes_per_doc), length)[
            valid_indices
        ]
        windows["doc"] = np.repeat(
            batch["doc"][row_slice].to_numpy(), np.maximum(word_counts - length + 1, 0)
        )
        windows["start"] = starts[valid_indices]
        yield windows


def _mark_repeats(windows: np.ndarray) -> None:
    """Flag, in place, windows that repeat and those seen earlier. Both flags remain valid as windows are added."""
    order = np.argsort(windows["name"])
    ties = np.flatnonzero(np.diff(windows["name"][order]) == 0)
    has_hash_match = np.zeros(len(windows), bool)
    has_hash_match[ties] = has_hash_match[ties + 1] = True
    match_indices = order[has_hash_match]
    matches = windows.take(match_indices)
    if (_change_mask(matches["check"]) & ~_change_mask(matches["name"])).any():
        match_indices = match_indices[np.lexsort((matches["check"], matches["name"]))]
        matches = windows.take(match_indices)

    group_offsets = np.flatnonzero(
        _change_mask(matches["name"]) | _change_mask(matches["check"])
    )
    sizes = np.diff(group_offsets, append=len(match_indices))
    in_first_doc = matches["doc"] == np.minimum.reduceat(
        matches["doc"], group_offsets
    ).repeat(sizes)
    starts = np.where(in_first_doc, matches["start"], np.iinfo(np.int32).max)
    seen_earlier = starts > np.minimum.reduceat(starts, group_offsets).repeat(sizes)
    windows["state"][match_indices] = (
        matches["state"]
        | _REPEATED * (sizes > 1).repeat(sizes)
        | _SEEN_EARLIER * seen_earlier
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    return np.diff(values, prepend=~values[:1]) != 0


def _document_partition_key(windows: np.ndarray) -> np.ndarray:
    return mix_hash64(windows["doc"].astype(np.uint64))


def _name_partition_key(windows: np.ndarray) -> np.ndarray:
    """Key possible first occurrences by hash. Known duplicates need no co-location, so they are keyed by document."""
    _mark_repeats(windows)
    return np.where(
        windows["state"] & _SEEN_EARLIER,
        _document_partition_key(windows),
        windows["name"],
    )


def _filter_repeated(windows: np.ndarray) -> np.ndarray:
    _mark_repeats(windows)
    repeated = windows.compress(windows["state"] != 0)
    # Zero out fields that are no longer needed so they take no space in a packet.
    repeated["check"] = 0
    return repeated


def _filter_seen_earlier(windows: np.ndarray) -> np.ndarray:
    repeated = _filter_repeated(windows)
    repeated["name"] = 0
    return repeated.compress(repeated["state"] & _SEEN_EARLIER)


def _documents_with_repeats(windows: np.ndarray) -> pa.Table:
    return pa.table({"doc": np.unique(_filter_repeated(windows)["doc"])})


def _sort_by_position(windows: np.ndarray) -> np.ndarray:
    doc_ranks = np.unique(windows["doc"], return_inverse=True)[1]
    return windows.take(np.argsort(doc_ranks << 32 | windows["start"]))


def _extend_windows(windows: np.ndarray, shift: int) -> np.ndarray:
    """Extend windows by ``shift`` words, keeping only those whose sub-windows are all in the input."""
    windows = _sort_by_position(windows)
    prefixes = windows[:-shift]
    suffixes = windows[shift:]
    is_contiguous = (prefixes["doc"] == suffixes["doc"]) & (
        suffixes["start"] - prefixes["start"] == shift
    )
    extended = prefixes.compress(is_contiguous)
    extended["check"] = extended["name"] >> 48
    extended["name"] = combine_hashes(extended["name"], suffixes["name"][is_contiguous])
    extended["state"] = 0
    return extended


def _covered_spans(windows: np.ndarray, length: int) -> pa.Table:
    sorted_windows = _sort_by_position(windows)
    is_span_start = np.ones(len(sorted_windows), bool)
    is_span_start[1:] = (np.diff(sorted_windows["doc"]) != 0) | (
        np.diff(sorted_windows["start"]) > length
    )
    bounds = [
        sorted_windows["start"][is_span_start],
        sorted_windows["start"][np.roll(is_span_start, -1)] + length,
    ]
    doc_numbers, doc_offsets = np.unique(
        sorted_windows["doc"][is_span_start], return_index=True
    )
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return pa.table(
        {
            "doc": doc_numbers,
            "spans": pa.ListArray.from_arrays(
                np.append(doc_offsets, len(spans)), spans
            ),
        }
    )


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]] | None
) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    if not spans:
        return text.decode(errors="replace"), len(text.split()), 0
    words = re.findall(_WORD_AND_SPACE_PATTERN, text)
    bounds = [
        0,
        *(span[key] for span in spans for key in ("start", "stop")),
        len(words),
    ]
    retained_words = [
        word
        for start, stop in zip(bounds[::2], bounds[1::2])
        for word in words[start:stop]
    ]
    indent = text[: len(text) - len(text.lstrip())]
    return (
        b"".join([indent, *retained_words]).decode(errors="replace"),
        len(words),
        len(words) - len(retained_words),
    )
