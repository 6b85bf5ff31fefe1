"""Shuffle and group records that are too small and numerous to store as individual Spark rows.

Records are NumPy structs, batched into *packets*: rows holding a destination group's address and its compressed
records. Writing directly to millions of groups would shrink each packet to a single record, so records are routed in
several hops, resolving one address digit per shuffle. Each additional shuffle multiplies the number of groups by the
fan-out, while group and packet sizes stay constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

_PACKET_SCHEMA = "address bigint, records binary"

Step = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PacketShuffler:
    """Partitions records of ``dtype`` into ``fan_out ** hops`` groups.

    A *key* function returns a uniformly distributed unsigned integer per record. It is called before every shuffle and
    may update the records in place, so it can also act as a map-side combiner.
    """

    dtype: np.dtype
    fan_out: int
    hops: int

    @classmethod
    def for_groups(
        cls, dtype: np.dtype, groups: int, max_fan_out: int
    ) -> PacketShuffler:
        hops = max(1, math.ceil(math.log(groups, max_fan_out)))
        return cls(dtype, math.ceil(groups ** (1 / hops)), hops)

    def group(
        self,
        df: DataFrame,
        read_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
        key_fn: Step,
    ) -> DataFrame:
        """Extract records from ``df`` with ``read_fn`` and route those with equal keys to the same group."""

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for records in read_fn(batch):
                    source_address = (
                        xxhash.xxh3_64_intdigest(records[:1].tobytes())
                        % self.fan_out**self.hops
                    )
                    yield self._pack(records, key_fn, source_address, 0)

        return self._forward(df.mapInArrow(pack_batches, _PACKET_SCHEMA), key_fn)

    def regroup(
        self, packets: DataFrame, transform_fn: Step, key_fn: Step
    ) -> DataFrame:
        """Apply ``transform_fn`` to each group and route output records with equal keys to the same group."""
        return self._forward(self._hop(packets, transform_fn, key_fn, 0), key_fn)

    def reduce(
        self,
        packets: DataFrame,
        reduce_fn: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each group's records and return the resulting rows."""
        return packets.groupBy("address").applyInArrow(
            lambda group: reduce_fn(self._unpack(group)), schema
        )

    def _forward(self, packets: DataFrame, key_fn: Step) -> DataFrame:
        for hop in range(1, self.hops):
            packets = self._hop(packets, np.asarray, key_fn, hop)
        return packets

    def _hop(
        self, packets: DataFrame, transform_fn: Step, key_fn: Step, hop: int
    ) -> DataFrame:
        def repack_group(group: pa.Table) -> pa.Table:
            return pa.table(
                self._pack(
                    transform_fn(self._unpack(group)),
                    key_fn,
                    group["address"][0].as_py(),
                    hop,
                )
            )

        return packets.groupBy("address").applyInArrow(repack_group, _PACKET_SCHEMA)

    def _pack(
        self, records: np.ndarray, key_fn: Step, source_address: int, hop: int
    ) -> pa.RecordBatch:
        """Build packets addressed to ``source_address`` with digit ``hop`` replaced by that of each record's key."""
        place_value = self.fan_out**hop
        digits = (key_fn(records) // place_value % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        counts = np.bincount(digits)
        used_digits = np.flatnonzero(counts)
        end_offsets = np.cumsum(counts)
        record_bytes = (
            records.take(np.argsort(digits, kind="stable"))
            .view(np.uint8)
            .reshape(-1, self.dtype.itemsize)
        )
        # Transpose the bytes (byte shuffle) so that unused high-order bytes form runs that compress well.
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(
                record_bytes[
                    end_offsets[digit] - counts[digit] : end_offsets[digit]
                ].T.copy()
            )
            for digit in used_digits
        ]
        addresses = (
            source_address
            + (used_digits - source_address // place_value % self.fan_out) * place_value
        )
        return pa.record_batch(
            {"address": addresses, "records": pa.array(payloads, pa.binary())}
        )

    def _unpack(self, group: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        payloads = [payload.as_buffer() for payload in group["records"]]
        end_offsets = np.cumsum(
            [
                zstandard.frame_content_size(payload) // record_size
                for payload in payloads
            ]
        )
        record_bytes = np.empty((end_offsets[-1], record_size), np.uint8)
        for payload, chunk in zip(payloads, np.split(record_bytes, end_offsets[:-1])):
            chunk[:] = (
                np.frombuffer(decompress(payload), np.uint8).reshape(record_size, -1).T
            )
        return record_bytes.ravel().view(self.dtype)
