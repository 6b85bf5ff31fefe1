"""Group near-duplicate documents by SimHash fingerprint using an anchor-point similarity join.

The anchors are the codewords of a Hamming code, which has covering radius 1: every bit string is at most one bit
from its nearest anchor. Each fingerprint is replicated to every anchor within that radius plus the distance
threshold. This includes the nearest anchor of each of its neighbours, where the pair is compared (Afrati, Das Sarma,
Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012). Fingerprints are first XOR-folded to the
code length, which never increases Hamming distance, so no pair is missed.

Only distinct fingerprints are joined. Exact duplicates add no join cost, and the skew from a cluster of near
duplicates is bounded by the size of the Hamming ball around an anchor.
"""

from __future__ import annotations

import math
import operator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf
from cloakroom.llm.columns import (
    document_key,
    find_hot_document_keys,
    restore_columns,
    stash_columns,
    text_bytes,
)
from cloakroom.llm.scratch import store
from cloakroom.operators.components import connected_components
from cloakroom.operators.lookup import lookup_join
from cloakroom.session import local_table

_BITS = 64
_HASH_SEED = 42
_COVERING_RADIUS = 1
_PARITY_BITS = range(2, 7)
# Maximum number of bit patterns to broadcast.
_MAX_BALL_SIZE = 1_000_000
# Assumed cost of shuffling a fingerprint to one anchor, measured in comparisons.
_VISIT_COST = 50
_HASH_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text with too few words forms a single shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    parity_bits: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. ``parity_bits`` selects the Hamming code and only affects performance. With 5 there are 2^26
    anchors and a replication factor of 156 at distance 2; with 6, 2^57 and 652. By default it is set by
    :func:`choose_parity_bits`.

    Null and empty texts have fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate
    rows and rows that share an id are each fingerprinted by their own text. Rows with a null id are assigned to a
    component, but ``component_id`` is null only if all its ids are null. Empty input yields empty output. Other
    columns are ignored.
    """
    doc_fingerprints, representatives, distinct_count = _build_fingerprint_groups(
        docs, shingle_words, max_distance, parity_bits
    )
    groups = lookup_join(
        doc_fingerprints,
        representatives.drop("first"),
        ["fingerprint"],
        max_entries=distinct_count,
    )
    return groups.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    parity_bits: int | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then
    arbitrarily.
    """
    _, representatives, _ = _build_fingerprint_groups(
        docs, shingle_words, max_distance, parity_bits
    )
    keys_to_keep = representatives.filter(F.col("first") == F.col("leader")).select(
        F.col("first").alias("document")
    )
    keyed_docs = stash_columns(docs, document=document_key())
    retained_docs = lookup_join(
        keyed_docs,
        keys_to_keep,
        ["document"],
        "left_semi",
        hot_keys=find_hot_document_keys(docs),
    )
    return restore_columns(retained_docs.dropDuplicates(["document"]))


def _build_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, parity_bits: int | None
) -> tuple[DataFrame, DataFrame, int]:
    """Return each row's ``document`` key and ``fingerprint``, the distinct fingerprints, and their count.

    Each distinct fingerprint has ``first``, its smallest document key, and ``leader``, the smallest in its component.
    """
    if (
        shingle_words < 1
        or max_distance < 0
        or parity_bits not in (None, *_PARITY_BITS)
    ):
        raise ValueError(
            "shingle_words must be positive, max_distance not negative and parity_bits from 2 to 6"
        )
    fingerprint_col = arrow_batch_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )(text_bytes())
    doc_fingerprints = store(
        docs.select(
            document_key().alias("document"), fingerprint_col.alias("fingerprint")
        )
    )
    distinct = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    distinct_count = distinct.count()
    parity_bits = parity_bits or choose_parity_bits(distinct_count, max_distance)

    edges = find_hamming_pairs(
        distinct.select("fingerprint"), max_distance, parity_bits
    )
    components = store(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(distinct, "fingerprint")
    )
    min_keys = components.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup_join(
        components, min_keys, ["component"], max_entries=components.count()
    ).select("fingerprint", "leader")
    representatives = distinct.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
    return doc_fingerprints, representatives, distinct_count


def choose_parity_bits(num_fingerprints: int, max_distance: int) -> int:
    """Return the ``parity_bits`` with the lowest estimated cost for ``num_fingerprints`` distinct fingerprints.

    A longer code has fewer fingerprints per anchor but a higher replication factor. Only the two longest codes that
    support the distance are considered, because real fingerprints cluster and would skew a shorter code's few anchors.
    """
    radius = _COVERING_RADIUS + max_distance

    def estimate_cost(parity_bits: int) -> float:
        replication_factor = _hamming_ball_size(parity_bits, radius) / 2**parity_bits
        num_anchors = 2 ** (2**parity_bits - 1 - parity_bits)
        return replication_factor * (_VISIT_COST + num_fingerprints / num_anchors)

    return min(
        [
            bits
            for bits in _PARITY_BITS
            if _hamming_ball_size(bits, radius) <= _MAX_BALL_SIZE
        ][-2:],
        key=estimate_cost,
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, parity_bits: int = 5
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair within Hamming distance ``max_distance`` once."""
    folded = fingerprints.withColumn(
        "folded", _xor_fold(F.col("fingerprint"), 2**parity_bits - 1)
    )
    hamming_ball = _build_hamming_ball(
        fingerprints.sparkSession, parity_bits, _COVERING_RADIUS + max_distance
    )
    # XORing a word with a bit pattern that has the same syndrome yields a codeword.
    replicated = (
        folded.withColumn("syndrome", _syndrome(F.col("folded"), parity_bits))
        .join(F.broadcast(hamming_ball), "syndrome")
        .withColumn("anchor", F.col("folded").bitwiseXOR(F.col("flips")))
    )
    nearest_anchors = replicated.filter(F.bit_count("flips") <= _COVERING_RADIUS)
    build_side = nearest_anchors.select(
        "anchor", F.col("fingerprint").alias("resident")
    )
    right = F.col("fingerprint")
    left = F.col("resident")
    return (
        replicated.join(build_side.hint("shuffle_hash"), "anchor")
        .filter((left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance))
        .select(left.alias("left"), right.alias("right"))
    )


def _xor_fold(bits: Column, length: int) -> Column:
    chunks = [F.shiftrightunsigned(bits, start) for start in range(0, _BITS, length)]
    return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
        2**length - 1
    )


def _syndrome(word: Column, parity_bits: int) -> Column:
    """Compute the syndrome as the XOR of the 1-based positions of the set bits. It is zero for a Hamming codeword."""
    positions = range(1, 2**parity_bits)
    parity_masks = [
        sum(1 << (pos - 1) for pos in positions if pos >> bit & 1)
        for bit in range(parity_bits)
    ]
    return sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, bit)
        for bit, mask in enumerate(parity_masks)
    )


def _hamming_ball_size(parity_bits: int, radius: int) -> int:
    return sum(
        math.comb(2**parity_bits - 1, num_flips) for num_flips in range(radius + 1)
    )


def _build_hamming_ball(
    spark: SparkSession, parity_bits: int, radius: int
) -> DataFrame:
    """Build a table of all masks that flip at most ``radius`` bits, along with their syndromes."""
    positions = range(1, 2**parity_bits)
    if _hamming_ball_size(parity_bits, radius) > _MAX_BALL_SIZE:
        raise ValueError("this distance needs a code with fewer parity_bits")
    patterns = [
        {
            "syndrome": reduce(operator.xor, flip_positions, 0),
            "flips": sum(1 << (pos - 1) for pos in flip_positions),
        }
        for num_flips in range(radius + 1)
        for flip_positions in combinations(positions, num_flips)
    ]
    return local_table(spark, patterns, "syndrome int, flips bigint")
