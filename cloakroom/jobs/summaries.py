"""Persisted sketches and Bloom filters for approximate queries between full runs. No token text is stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cloakroom.operators.sketches import (
    build_bloom_filter,
    bloom_word_count,
    screen,
    estimate_token_overlap,
    build_token_sketches,
)
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import AnyPath, Location


def update_overlap(
    master: DataFrame, vault: DataFrame, state_dir: AnyPath, batch_name: str
) -> DataFrame:
    """Append sketches for one batch from each side and estimate the token overlap across all batches so far."""
    sketches = VersionedTable(
        master.sparkSession, state_dir, "side string, tokengroup string, sketch binary"
    )
    sketches.append(build_token_sketches(master, vault), batch_name)
    return estimate_token_overlap(sketches.read())


@dataclass(frozen=True)
class DeliveredTokenBloomFilter:
    """A persisted Bloom filter of delivered tokens."""

    folder: Location

    @classmethod
    def build(cls, delivered_df: DataFrame, path: AnyPath) -> DeliveredTokenBloomFilter:
        folder = Location(delivered_df.sparkSession, path)
        word_count = bloom_word_count(delivered_df.count())
        with folder.publishing() as tmp_dir:
            build_bloom_filter(delivered_df, word_count).write.parquet(
                str(tmp_dir / "words")
            )
            (tmp_dir / "word_count").write_text(str(word_count))
        return cls(folder)

    def screen(self, tokens_df: DataFrame) -> DataFrame:
        """Add ``maybe_delivered`` to distinct ``domain`` and ``token`` rows. False guarantees that the token is new."""
        bloom_df = (self.folder / "words").read_table("word bigint, bits bigint")
        return screen(
            tokens_df,
            bloom_df,
            int((self.folder / "word_count").read_text()),
            "maybe_delivered",
        )
