"""Score document quality with an additive model of text statistics, trained on labelled examples."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf
from cloakroom.llm.additive_model import AdditiveModel, BoostingConfig
from cloakroom.llm.columns import deterministic_uniform, text_bytes, with_struct_fields
from cloakroom.llm.quality_rules import (
    SENTENCE_ENDS,
    count_bytes,
    measure,
    get_non_blank_lines,
)
from cloakroom.llm.words import word_hashes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": string.punctuation.encode(),
}


def extract_text_features(text: bytes) -> dict[str, float]:
    """Compute vocabulary-independent features over the full text."""
    hashes = word_hashes(text.split())
    lines = get_non_blank_lines(text)
    metrics = measure(text, hashes)
    frequencies = np.unique(hashes, return_counts=True)[1]
    word_count = max(metrics.n_words, 1)
    char_count = max(metrics.word_chars, 1)
    line_count = max(len(lines), 1)
    return {
        "log_words": math.log(word_count),
        "word_length": metrics.word_chars / word_count,
        "log_line_words": math.log(word_count / line_count),
        "distinct_words": len(frequencies) / word_count,
        "top_word": frequencies.max(initial=0) / word_count,
        "stutters": np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        "repeated_words": metrics.n_repeat_words / word_count,
        "repeated_lines": metrics.n_dup_lines / line_count,
        "finished_lines": sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines)
        / line_count,
        "symbols": metrics.n_symbols / char_count,
        **{
            name: count_bytes(text, byte_values) / char_count
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


FEATURES = tuple(extract_text_features(b""))


def _feature_values(text: bytes) -> list[float]:
    return list(extract_text_features(text).values())


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier backed by an :class:`AdditiveModel` whose terms index into ``FEATURES``."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityClassifier:
        """Train on the texts of at most ``max_examples`` labelled documents, sampled by a hash of their id.

        ``labels`` must have ``doc_id`` and ``quality`` columns. Labels that are not 0 or 1, have a null id or match no
        document are ignored. If an id has several labels, the lowest is used. With no examples, every score is 0.5.
        """
        valid_labels = labels.filter(
            F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
        )
        unique_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").alias("quality")
        )
        # Downsample first to keep the sort small regardless of the number of labels.
        sample_value = deterministic_uniform("doc_id")
        sampled_labels = (
            unique_labels.filter(
                sample_value * unique_labels.count() < 2 * max_examples
            )
            .orderBy(sample_value)
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id",
                "quality",
                arrow_batch_udf(_feature_values, "array<double>")(text_bytes()).alias(
                    "features"
                ),
            )
            .groupBy("doc_id", "quality")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_matrix = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(feature_matrix, examples["quality"].to_numpy(), config)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``) to every row.

        The score depends only on the full text, and null is scored as an empty string. Rows are scored independently,
        so ids and duplicates have no effect. Empty input produces empty output. Other columns are preserved unless
        their names collide with an added column. No shuffle is required.
        """

        @F.arrow_udf("score double, predicted int")
        def score_batch(texts: pa.Array) -> pa.Array:
            feature_matrix = np.array(
                [_feature_values(text.as_py()) for text in texts]
            ).reshape(-1, len(FEATURES))
            scores = self.model.probabilities(feature_matrix)
            return pa.StructArray.from_arrays(
                [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
            )

        return with_struct_fields(docs, score_batch(text_bytes()))
