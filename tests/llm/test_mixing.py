import math
from collections import Counter, defaultdict

import pytest

from cloakroom.llm import queries
from cloakroom.llm.mixing import SourceMix, weights_by_name, cyclic_weights
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset


def reference_targets(sizes):
    weights = {
        source: [5, 2, 1][index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_query_matches_source_targets_within_tolerance(spark, corpus):
    source_by_doc_id = dict(corpus.sql("SELECT doc_id, source FROM documents"))
    rows_by_source = defaultdict(list)
    for row in queries.source_mixing(spark, corpus.folder).collect():
        assert row.size == len(split_words(corpus.texts[row.doc_id])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[source_by_doc_id.pop(row.doc_id)].append(row)
    assert not source_by_doc_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        # The tolerance is four standard deviations at the worst-case sampling variance.
        assert abs(sum(row.taken for row in rows) - target) <= 2 * math.hypot(
            *(row.size for row in rows)
        )


def test_copies_match_sampling_rate_regardless_of_partitioning(spark, crowded):
    rows = [
        (doc_id, "one two", "web" if doc_id < 4000 else "books")
        for doc_id in range(5000)
    ]
    docs = documents(spark, rows, ", source string")
    mix = SourceMix(weights_by_name({"web": 1, "books": 1}))
    sampled_rows = mix.apply(docs).collect()
    assert row_multiset(sampled_rows) == row_multiset(mix.apply(docs.repartition(5)))
    assert Counter(row.source for row in sampled_rows) == pytest.approx(
        {"web": 2500, "books": 2500}, rel=0.05
    )
    assert {(row.rate, row.copies) for row in sampled_rows} == {
        (0.625, 1),
        (2.5, 2),
        (2.5, 3),
    }
    assert len({(row.doc_id, row["copy"]) for row in sampled_rows}) == len(sampled_rows)


def test_handles_edge_case_rows(spark, crowded):
    long_text = "word " * 200_000
    rows = [
        (1, long_text, "a"),
        (2, long_text, "é"),
        (2, long_text, "é"),
        (3, None, "Z"),
        (4, "", "Z"),
    ]
    rows += [(None, long_text, None), (5, "", "😀")]
    mix = SourceMix(cyclic_weights([5, 2, 1]), total_share=1.5, max_rate=2)
    plan_rows = mix.plan(
        with_conflicting_columns(
            documents(spark, rows, ", source string"), "size", "rate"
        )
    ).collect()
    assert preserves_conflicting_columns(plan_rows)
    # The weights are Z 5, a 2, é 1, 😀 5 and null 2; sources a and null are capped by max_rate.
    assert row_multiset(
        (row.source, row.size, row.target, row.copies) for row in plan_rows
    ) == row_multiset(
        [("a", 200_000, 400_000, 2), (None, 200_000, 400_000, 2), ("😀", 0, 0, 0)]
        + [("é", 200_000, 400_000, 1), ("Z", 0, 0, 0)] * 2
    )
    assert mix.apply(documents(spark, [], ", source string")).collect() == []


def test_output_is_below_target_when_all_weighted_sources_are_capped(spark):
    docs = documents(
        spark, [(1, "a", "small"), (2, "b c d e f", "unwanted")], ", source string"
    )
    assert row_multiset(
        SourceMix(weights_by_name({"small": 1}), max_rate=2)
        .apply(docs)
        .select("doc_id")
    ) == row_multiset([(1,), (1,)])
