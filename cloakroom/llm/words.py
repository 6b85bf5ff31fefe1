"""Array helpers for texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive stretches of ``texts``, each of at most ``size`` bytes plus one text."""
    slab_numbers = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    firsts = np.unique(slab_numbers, return_index=True)[1].tolist()
    return (slice(start, stop) for start, stop in pairwise([*firsts, len(texts)]))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one thing followed by another."""
    return mix_hash64(first * _GOLDEN + second)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, given the hashes of the words."""
    count = max(len(hashes) - length + 1, 0)
    windows = hashes[:count].copy()
    for offset in range(1, length):
        windows *= _GOLDEN
        windows ^= windows >> 32
        windows += hashes[offset : offset + count]
    return windows
