"""Store a tokenized corpus in Parquet, laid out for selective reads of tokens or metadata.

::

    <folder>/documents/part-*.parquet    doc_id, shard, offset, n_tokens, ids, and a metadata struct
    <folder>/shards/part-*.parquet       shard, shard_start, shard_tokens

Documents are sorted by id across the files in filename order, with one list of token ids per row. Row groups and
pages are kept small, and every file has page indexes. Since ``doc_id`` and ``offset`` are sorted, a filter on either
can skip pages, and column pruning avoids reading ``ids`` unless a query selects it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.functions.names import named
from cloakroom.llm.columns import document_key, text_bytes
from cloakroom.llm.encoding import Encoder
from cloakroom.operators.lookup import lookup_join
from cloakroom.storage import AnyPath, Location

_ENCODED_SCHEMA = "offset bigint, n_tokens bigint, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings. Use dictionary encoding for typical text, delta for very large vocabularies."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 1024

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A few long documents can fill a page, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


class TokenFiles:
    """Reader and writer for the tokenized corpus in ``folder``."""

    def __init__(self, spark: SparkSession, folder: AnyPath) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        metadata: Sequence[str] = (),
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize every row and publish the complete output folder, which must not already exist.

        Null or empty text is encoded as just the end token, and long texts are not truncated. Duplicate rows are all
        written. Rows that share an id are ordered by text hash, and null ids sort last. Empty input yields files with
        no rows. Columns listed in ``metadata`` are preserved, nested in a ``metadata`` struct to avoid name
        collisions.
        """
        metadata_cols = (
            [F.struct(*map(named, metadata)).alias("metadata")] if metadata else []
        )
        keyed_docs = docs.select(
            document_key().alias("key"), text_bytes().alias("text"), *metadata_cols
        ).select("key.*", "*")
        # Use the input partition id as the last sort key so that even duplicate rows can be split across shards.
        sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
        partitioned = keyed_docs.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(*sort_keys)
        texts = partitioned.sortWithinPartitions(*sort_keys).drop(
            "key", "no_id", "text_hash", "origin"
        )
        schema = StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
        )
        encoded = texts.mapInArrow(partial(_encode_shard, encoder=encoder), schema)
        encoded = encoded.withColumn("shard", F.spark_partition_id())

        with self.folder.publishing() as staging_dir:
            encoded.write.options(**layout.options()).parquet(
                str(staging_dir / "documents")
            )
            written_docs = (staging_dir / "documents").read_table(encoded.schema)
            shard_sizes = written_docs.groupBy("shard").agg(
                F.sum("n_tokens").alias("shard_tokens")
            )
            # An unpartitioned window is safe here because there is only one row per file.
            shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
                "shard_tokens"
            )
            shard_sizes.select(
                "shard", shard_start.alias("shard_start"), "shard_tokens"
            ).write.parquet(str(staging_dir / "shards"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, any ``metadata``, ``n_tokens``, ``ids`` and ``start`` (the global token offset)."""
        return self._placed(self._stored())

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in the global offset range ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``."""
        shard = F.col("shard")
        offset = F.col("offset")
        shard_start = F.col("shard_start")
        overlapping_shards = self._shards().filter(
            (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
        )
        bounds = (
            overlapping_shards.agg(
                F.min(shard), F.min(shard_start), F.max(shard), F.max(shard_start)
            )
            .na.fill(-1)
            .first()
        )
        first_shard, first_start, last_shard, last_start = bounds
        # Only predicates that compare a stored column with a literal are pushed down to the page indexes.
        first_offset = (
            self._stored()
            .filter((shard == first_shard) & (offset <= start - first_start))
            .agg(F.max(offset))
            .first()[0]
        )
        docs_in_range = self._stored().filter(
            (
                (shard > first_shard)
                | ((shard == first_shard) & (offset >= (first_offset or 0)))
            )
            & (
                (shard < last_shard)
                | ((shard == last_shard) & (offset < stop - last_start))
            )
        )
        doc_start = F.col("start")
        low = F.greatest(doc_start, F.lit(start))
        high = F.least(doc_start + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "ids", (low - doc_start + 1).cast("int"), (high - low).cast("int")
        )
        return (
            self._placed(docs_in_range)
            .filter(low < high)
            .select("doc_id", low.alias("start"), ids.alias("ids"))
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet((self.folder / "documents").literal)

    def _shards(self) -> DataFrame:
        return (self.folder / "shards").read_table(_SHARD_SCHEMA)

    def _placed(self, docs: DataFrame) -> DataFrame:
        shards = self._shards().drop("shard_tokens")
        joined = lookup_join(docs, shards, ["shard"], max_entries=shards.count())
        return joined.withColumn("start", F.col("shard_start") + F.col("offset")).drop(
            "shard", "shard_start", "offset"
        )


def _encode_shard(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice, ids, token_counts in encoder(batch["text"]):
            offsets = np.append(0, np.cumsum(token_counts))
            yield (
                batch[row_slice]
                .drop_columns("text")
                .append_column("offset", pa.array(tokens_written + offsets[:-1]))
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column(
                    "ids", pa.ListArray.from_arrays(offsets, ids.view("<i4"))
                )
            )
            tokens_written += len(ids)
