import math

import numpy as np
import pyarrow as pa
import pytest

from cloakroom.llm import queries, queries_sql
from cloakroom.llm.top_k import (
    BlockSizes,
    VectorBlock,
    quantize,
    prune_candidates,
    find_top_k_matches,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, table


def test_query_matches_reference_sql(spark, corpus):
    corpus.assert_equal(
        queries.top_k_search(spark, corpus.folder), queries_sql.TOP_K_SEARCH_SQL
    )


@pytest.mark.parametrize(
    ("dimensions", "low", "high"),
    [(1, -3, 4), (7, -2, 3), (33, -900, 900), (5, 10**9, 10**9 + 4)],
)
def test_matches_brute_force_across_blocks(spark, dimensions, low, high):
    values = np.random.default_rng(dimensions).integers(low, high, (3000, dimensions))
    values[::3] = values[0]
    expected = []
    for query_id in range(0, 3000, 100):
        scores = (values @ values[query_id]).tolist()
        ranked = sorted(
            (-score, candidate_id)
            for candidate_id, score in enumerate(scores)
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:5], 1)
        ]
    vectors = table(
        spark, "vec_id bigint, vector array<bigint>", enumerate(values.tolist())
    )
    matches = find_top_k_matches(
        vectors.filter("vec_id % 100 = 0"),
        vectors,
        5,
        BlockSizes(queries=12, candidates=1500),
    )
    assert row_multiset(matches) == row_multiset(expected)


def test_large_query_block(spark):
    values = np.random.default_rng(0).integers(-50, 50, (5020, 6))
    scores = values[20:] @ values[:20].T
    vectors = table(
        spark, "vec_id bigint, vector array<bigint>", enumerate(values.tolist())
    )
    matches = find_top_k_matches(
        vectors.filter("vec_id >= 20"), vectors.filter("vec_id < 20"), 1
    ).drop("rank")
    assert row_multiset(matches) == row_multiset(
        zip(
            range(20, 5020), scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        )
    )


def test_prunes_most_candidates_without_false_negatives():
    values = np.random.default_rng(0).normal(0, 128, (2000, 64)).astype(np.int64)
    vectors = VectorBlock(
        pa.table({"vec_id": np.arange(2000), "vector": list(values)}), 64
    )
    scores = values @ values.T
    np.fill_diagonal(scores, -(10**9))
    thresholds = np.sort(scores)[:, -2]
    query_indices, candidate_indices = prune_candidates(
        vectors, vectors, np.arange(2000), thresholds
    )
    assert np.count_nonzero(
        scores[query_indices, candidate_indices] > thresholds[query_indices]
    ) == np.count_nonzero(scores > thresholds[:, None])
    assert len(query_indices) < 0.3 * scores.size


def test_handles_edge_cases(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e10]),
        (None, [1.0]),
    ]
    rows = [
        (0, [1.0, -0.3]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [0.0, 1.0, 5.0]),
        (3, [7.0]),
        *invalid_rows,
    ]
    vectors = with_conflicting_columns(
        quantize(table(spark, "vec_id bigint, embedding array<float>", rows), scale=2),
        "score",
    )
    matches = find_top_k_matches(vectors.filter("vec_id IN (0, 4, 6)"), vectors)
    assert row_multiset(matches) == row_multiset(
        [(0, 1, 1, 8), (0, 2, 2, 0), (0, 3, 3, -2)]
    )
    assert (
        find_top_k_matches(vectors, vectors.limit(0)).collect()
        == find_top_k_matches(vectors.limit(0), vectors).collect()
        == []
    )
