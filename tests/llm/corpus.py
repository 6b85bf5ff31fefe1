"""Helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cloakroom.llm.encoding import vocabulary_file
from cloakroom.llm.queries import END_ID
from tests.support import row_multiset, table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "document",
    "spans",
    "lines",
    "place",
    "fingerprint",
    "rank",
    "a.b`c",
)


class Corpus:
    """A folder of corpus tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        for name in ("documents", "labels", "embeddings"):
            self._duckdb.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        self.texts = dict(
            self.sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
        )

    def sql(self, query: str) -> list[tuple]:
        return self._duckdb.sql(query).fetchall()

    def assert_equal(self, actual_df: DataFrame, query: str) -> None:
        expected = self._duckdb.sql(query)
        assert actual_df.columns == expected.columns
        assert row_multiset(actual_df) == row_multiset(expected.fetchall())


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return table(spark, f"doc_id bigint, text string{extra_columns_ddl}", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns`` to ``df``, each set to the literal ``"own"``."""
    return df.select(
        "*",
        *[F.lit("own").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words followed by a full stop."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
            for _ in range(n_words)
        )
        + "."
    )


def random_language_text(language: str, seed: int, n_words: int) -> str:
    """Generate random text from a synthetic vocabulary seeded by the ``language`` name."""
    vocabulary = random_text(zlib.crc32(language.encode()), 300).rstrip(".").split()
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words)) + "."


@cache
def _tokenizer(vocab_name: str) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(vocab_name)))


def reference_token_ids(
    text: str | None, vocab_name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append ``END_ID``."""
    return [
        *_tokenizer(vocab_name).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
