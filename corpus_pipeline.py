"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Empty input produces empty output at every stage, and texts of any length are
processed without truncation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.columns import own, restore_columns, stash_columns
from cloakroom.llm.language_id import LanguageIdentifier
from cloakroom.llm.line_dedup import remove_repeated_lines
from cloakroom.llm.packing import pack_documents
from cloakroom.llm.queries import (
    MAX_BIT_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    SOURCE_MIX,
    read_corpus_table,
    build_packing_encoder,
)
from cloakroom.llm.scratch import store
from cloakroom.llm.simhash import drop_near_duplicates


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language, and fill a null ``lang`` with the prediction.

    Drops null texts, texts with no letters, and ties between languages. Each row is classified independently.
    """
    predictions_df = LanguageIdentifier.fit(docs).identify(
        _select_operator_input(docs, "text")
    )
    return restore_columns(
        predictions_df.filter(~F.col("rejected")),
        lang=F.coalesce(own("lang"), "lang_pred"),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute ``n_chars``.

    Rows are kept even if all their lines are removed. Null texts stay null, and duplicate rows get identical results.
    """
    deduplicated_df = remove_repeated_lines(
        _select_operator_input(docs, "doc_id", "text"), max_edits=1
    )
    return restore_columns(
        deduplicated_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Exact duplicate rows share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share. Copies keep their id.

    Null and empty texts have size zero, and duplicate rows are counted separately.
    """
    return restore_columns(
        SOURCE_MIX.apply(_select_operator_input(docs, "doc_id", "text", "source"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating copies separately. A null or empty text encodes to just the end token.

    Returns one row per piece, with its token ids and its position in a sequence. Other columns are dropped.
    """
    return pack_documents(docs, build_packing_encoder(spark), SEQUENCE_LENGTH)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _select_operator_input(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, stashing all original columns so its output cannot overwrite them."""
    return stash_columns(docs, **{name: F.col(name) for name in columns})
