"""Compression-based language identification.

Each language is represented only by a text sample, used as a Zstandard raw-content dictionary. A document is
compressed with each dictionary and assigned the language with the smallest output (Benedetto, Caglioti and
Loreto, "Language trees and zipping", 2002). If the margin over the runner-up is too small, the document is rejected.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.columns import deterministic_uniform, text_bytes, with_struct_fields
from cloakroom.llm.scratch import store

UNDETERMINED = "und"

# Compress in chunks of this size, because a long input would act as its own dictionary.
_CHUNK_BYTES = 1024
# The compressor does not search for matches in the final input bytes, and leaves very short input uncompressed.
_PADDING = bytes(24)
_SPARE_EXCERPTS = 50
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _normalize_text(text: str) -> bytes:
    """Reduce text to lowercase, single-spaced words, since case, digits and layout carry little language signal."""
    return b" ".join(
        [b"", *text.lower().encode().translate(None, _NOT_LETTERS).split(), b""]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        excerpt_count: int = 500,
        excerpt_chars: int = 400,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Build a dictionary per ``lang`` from ``excerpt_count`` documents, sampling documents and offsets by hash.

        Rows with no language or no letters are ignored. More than ``max_languages`` languages raises ``ValueError``,
        so the three limits together bound the data that is collected and broadcast.
        """
        labelled_df = docs.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts_df = store(labelled_df.groupBy("lang").count())
        if counts_df.count() > max_languages:
            raise ValueError(f"more than {max_languages} languages")
        start = F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1,
        ).cast("int")
        excerpt = F.make_valid_utf8(F.substring("text", start + 1, excerpt_chars))
        samples_df = (
            labelled_df.select(
                "lang", "text", deterministic_uniform("doc_id", "text").alias("draw")
            )
            .join(F.broadcast(counts_df), "lang")
            # Downsample first, so only about twice the requested excerpts per language are shuffled and ranked.
            .filter(
                F.col("draw") * F.col("count") < 2 * excerpt_count + _SPARE_EXCERPTS
            )
            .select("lang", "draw", excerpt.alias("excerpt"))
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .filter(F.col("rank") <= excerpt_count)
            .groupBy("lang")
            .agg(F.array_sort(F.collect_set("excerpt")))
        )
        return cls(
            {
                lang: _normalize_text(" ".join(texts))
                for lang, texts in samples_df.collect()
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add ``lang_pred``, its margin as ``score``, and a ``rejected`` flag for margins below ``min_margin``.

        The margin is the fraction of bytes saved relative to the runner-up, or 1 if there is none. Ties resolve to
        the first language in code point order, with a margin of zero. Texts that are null or contain no letters are
        labelled ``und``, scored zero and rejected, as are all texts if the model has no languages.

        Predictions use the full text and no other column. Rows are classified independently, so ids and duplicates
        have no effect, and empty input yields empty output. Other columns are preserved unless they share a name with
        an output column. No shuffle is required.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(dict(self.dictionaries))

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = _CompressionClassifier(dictionaries.value, min_margin)
            for texts in batches:
                yield pa.array(
                    [
                        classifier.verdict(text.as_py().decode(errors="replace"))
                        for text in texts
                    ],
                    _PREDICTION_TYPE,
                )

        return with_struct_fields(docs, predict_language(text_bytes()))


class _CompressionClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._min_margin = min_margin

    def verdict(self, text: str) -> tuple[str, float, bool]:
        if not (self._compressors and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, True
        content = _normalize_text(text)
        chunks = [
            content[offset : offset + _CHUNK_BYTES] + _PADDING
            for offset in range(0, len(content), _CHUNK_BYTES)
        ]
        sizes = {
            lang: sum(map(len, map(compressor.compress, chunks)))
            for lang, compressor in self._compressors.items()
        }
        best_lang = min(sorted(sizes), key=sizes.get)
        margin = 1 - sizes.pop(best_lang) / min(sizes.values(), default=math.inf)
        return best_lang, margin, margin < self._min_margin


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for word-length matches, with a minimal frame header to avoid diluting the margin."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=2,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
