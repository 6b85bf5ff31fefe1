"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of *w* components. Their squared distance is at least the sum, over segments, of *w*
times the squared differences of their means and of their standard deviations (Hwang, Han and Ahn, "A fast nearest
neighbor search algorithm by nonlinear embedding", 2012). Since the norms are known, this gives an upper bound on the
inner product. Pairs that cannot exceed a query's current k-th best score are pruned, from coarse segments to fine,
and only the remaining pairs are scored exactly, in integer arithmetic.

Queries and candidates are hash-partitioned into blocks by id, and each pair of blocks (a tile) is one unit of work.
Neither side is broadcast or collected, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cloakroom.llm.scratch import get_shuffle_partitions, store

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min
# Below this squared norm, inner products cannot overflow int64.
_MAX_SQUARED_NORM = 9e18
# Relative to the squared norms; well above the floating-point error in the bounds.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 2048
_CANDIDATE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BlockSizes:
    """Average number of queries and candidates a task holds in memory at a time.

    Each side is replicated once per block of the other, so equal sizes minimize shuffle volume for a memory budget.
    """

    queries: int = 16384
    candidates: int = 16384


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Components that are null, non-finite or outside the int64 range become null.
    """
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    vector = F.transform(
        scaled, lambda value: F.when(F.abs(value) < 2.0**63, F.floor(value))
    )
    return embeddings.select("vec_id", vector.alias("vector"))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and gets all candidates
    if there are fewer than ``k``. Ties are broken by the smaller id.

    A row is skipped if its id, its vector or any component is null, or if its norm is large enough that a score could
    overflow int64. Vectors with fewer dimensions, including empty ones, are zero-padded. Rows are deduplicated by id,
    keeping the smallest vector. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = store(_prepare_vectors(queries))
    candidates = store(_prepare_vectors(candidates))
    block_counts = {
        "query_block": max(1, math.ceil(queries.count() / block_sizes.queries)),
        "candidate_block": max(
            1, math.ceil(candidates.count() / block_sizes.candidates)
        ),
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast("int"),
        )
        replicated = bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
        )
        return replicated.repartition(
            get_shuffle_partitions(df), *block_counts
        ).groupBy(*block_counts)

    tiles = group_by_tile(queries, *block_counts).cogroup(
        group_by_tile(candidates, *reversed(block_counts))
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, value: total + F.pow(value, 2)
    )
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vectors = valid_rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


class VectorBlock:
    """A block of vectors sorted by id, with summary statistics for each segment width, from coarse to fine."""

    def __init__(self, table: pa.Table, dimensions: int) -> None:
        table = table.sort_by("vec_id")
        widths = [width for width in (256, 64, 16, 4, 2) if width < max(dimensions, 3)]
        padded_dimensions = max(1, math.ceil(dimensions / widths[0])) * widths[0]
        self.ids = table["vec_id"].to_numpy()
        self.values = np.zeros((len(table), padded_dimensions), np.int64)
        value_mask = (
            np.arange(padded_dimensions)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        self.values[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
        self.squared_lengths = np.square(self.values, dtype=float).sum(axis=1)
        self.summaries = [self._summary(width) for width in widths]

    def _summary(self, width: int) -> np.ndarray:
        """Return segment means and standard deviations, scaled to preserve each vector's norm."""
        segments = self.values.reshape(len(self.values), -1, width)
        return math.sqrt(width) * np.hstack(
            [segments.mean(axis=2), segments.std(axis=2)]
        )


def prune_candidates(
    queries: VectorBlock,
    candidates: VectorBlock,
    candidate_indices: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the (query, candidate) index pairs within ``candidate_indices`` whose score may exceed ``thresholds``."""
    rows = np.arange(len(queries.ids))
    columns = candidate_indices
    pair_mask = queries.ids[:, None] != candidates.ids[columns]
    tolerance = _ROUNDING_TOLERANCE * (
        queries.squared_lengths + candidates.squared_lengths[candidate_indices].max()
    )
    cutoffs = thresholds + 0.5 - tolerance
    for query_summary, candidate_summary in zip(
        queries.summaries, candidates.summaries
    ):
        # Summaries preserve norms and never increase distances, so their inner product is an upper bound on the score.
        pair_mask &= (
            query_summary[rows] @ candidate_summary[columns].T > cutoffs[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask][:, column_mask]
    row_indices, column_indices = np.nonzero(pair_mask)
    return np.stack([rows[row_indices], columns[column_indices]])


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    if not (len(query_rows) and len(candidate_rows)):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    dimensions = max(
        pc.max(pc.list_value_length(rows["vector"])).as_py()
        for rows in (query_rows, candidate_rows)
    )
    candidates = VectorBlock(candidate_rows, dimensions)
    batches = (
        query_rows.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        [
            _find_best_matches(VectorBlock(batch, dimensions), candidates, k)
            for batch in batches
        ]
    )


def _find_best_matches(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> pa.Table:
    num_queries = len(queries.ids)
    k = min(k, len(candidates.ids))
    # Three rows (query index, candidate index, score) with k columns per query, in descending score order.
    top_k = np.stack(
        [
            np.arange(num_queries).repeat(k),
            np.zeros(num_queries * k, np.int64),
            np.full(num_queries * k, _NO_SCORE),
        ]
    )
    # Candidates are processed in id order, so a later one needs a strictly higher score to enter the top k.
    for batch_indices in np.array_split(
        np.arange(len(candidates.ids)),
        math.ceil(len(candidates.ids) / _CANDIDATE_BATCH_SIZE),
    ):
        thresholds = top_k[2, k - 1 :: k]
        match_batches = [top_k]
        pairs = prune_candidates(queries, candidates, batch_indices, thresholds)
        for query_indices, candidate_indices in np.array_split(
            pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1
        ):
            scores = np.einsum(
                "ij,ij->i",
                queries.values[query_indices],
                candidates.values[candidate_indices],
            )
            match_batches.append(
                np.stack([query_indices, candidate_indices, scores])[
                    :, scores > thresholds[query_indices]
                ]
            )
        merged = np.hstack(match_batches)
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        top_k = merged[
            :,
            (
                np.searchsorted(merged[0], np.arange(num_queries))[:, None]
                + np.arange(k)
            ).ravel(),
        ]
    query_indices, candidate_indices, scores = top_k[:, top_k[2] != _NO_SCORE]
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": candidates.ids[candidate_indices],
            "score": scores,
        }
    )
