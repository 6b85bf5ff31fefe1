"""Helpers for adding result columns to documents while preserving their other columns, regardless of name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.names import named
from cloakroom.operators.lookup import find_hot_keys, sample_for_skew

# Matches the same words as ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STASH_PREFIX = "own:"


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the id (nulls last), then a hash of the text."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    # Match the persisted type exactly, so joins on the key need no cast and can reuse its partitioning.
    return key.cast("struct<no_id: boolean, doc_id: bigint, text_hash: bigint>")


def find_hot_document_keys(docs: DataFrame) -> list[int]:
    """Find hot keys for a lookup on :func:`document_key`. Text is read only if an id, including null, is hot."""
    [hot_ids] = find_hot_keys(sample_for_skew(docs), ["doc_id"])
    return find_hot_keys(sample_for_skew(docs), [document_key()])[0] if hot_ids else []


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by ``seeds``."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2.0**53


def stash_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions and add ``temp_columns``. Access originals with :func:`own`."""
    columns = {
        _STASH_PREFIX + name: named(name) for name in rows.columns
    } | temp_columns
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def own(name: str) -> Column:
    return named(_STASH_PREFIX + name)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the stashed columns and add ``results``, replacing any columns with the same name."""
    names = [
        name.removeprefix(_STASH_PREFIX)
        for name in rows.columns
        if name.startswith(_STASH_PREFIX)
    ]
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*zip(names, map(own, names)), *results.items()]
    }
    return rows.select(*columns.values())


def with_struct_fields(rows: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct to ``rows``, replacing any columns with the same name."""
    return restore_with_struct_fields(
        stash_columns(rows, results=results), F.col("results")
    )


def restore_with_struct_fields(rows: DataFrame, results: Column) -> DataFrame:
    """Apply :func:`restore_columns` with the fields of the ``results`` struct."""
    # A generator evaluates its struct once per row, even when a downstream filter references one of the fields.
    fields = F.inline(F.array(results))
    expanded_df = rows.select(
        *[named(name) for name in rows.columns if name.startswith(_STASH_PREFIX)],
        fields,
    )
    return restore_columns(
        expanded_df, **{name: named(name) for name in rows.select(fields).columns}
    )
