"""Corpus queries with production settings, run on a directory of ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.encoding import Encoder, vocabulary_file
from cloakroom.llm.language_id import LanguageIdentifier
from cloakroom.llm.line_dedup import remove_repeated_lines
from cloakroom.llm.mixing import SourceMix, cyclic_weights
from cloakroom.llm.packing import pack_documents
from cloakroom.llm.quality_classifier import QualityClassifier
from cloakroom.llm.quality_rules import apply_quality_rules
from cloakroom.llm.simhash import find_near_duplicate_groups
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.token_files import TokenFiles
from cloakroom.llm.top_k import quantize, find_top_k_matches
from cloakroom.storage import Location, work_folder

END_ID = 2
SEQUENCE_LENGTH = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_MIX = SourceMix(cyclic_weights([5, 2, 1]), total_share=1.5, max_rate=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").literal)


def build_packing_encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, vocabulary_file("byte_bpe_50k.json"), END_ID)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and report the removed line numbers per document."""
    return remove_repeated_lines(_read_texts(spark, data_dir), max_edits=1)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    token_files = TokenFiles(spark, work_folder(spark, "tokens"))
    encoder = Encoder(spark, vocabulary_file("word_bpe_49k.json"), END_ID)
    token_files.write(
        read_corpus_table(spark, data_dir), encoder, metadata=["lang", "source"]
    )
    tokenized = token_files.documents().select("doc_id", "start", "n_tokens", "ids")
    return tokenized.mapInArrow(
        _with_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), build_packing_encoder(spark), SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed per rule, and whether it passes the filter."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of five folds held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    classifier = QualityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classifier.score(docs, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each embedding whose id is divisible by 100."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=1024)
    return find_top_k_matches(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mix_plan = SOURCE_MIX.plan(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = pa.array(
            [zlib.crc32(ids.values.to_numpy()) for ids in batch["ids"]], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
