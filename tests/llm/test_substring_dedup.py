import random

import pytest

from cloakroom.llm import queries, queries_sql
from cloakroom.llm.substring_dedup import (
    PrefixDoublingConfig,
    find_longest_repeats,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset


def reference_substring_dedup(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return deduplicated


def test_query_matches_reference_sql(spark, corpus):
    corpus.assert_equal(
        queries.substring_dedup(spark, corpus.folder), queries_sql.SUBSTRING_DEDUP_SQL
    )


@pytest.mark.parametrize(
    ("window", "doubling"),
    [
        (1, PrefixDoublingConfig()),
        (11, PrefixDoublingConfig(first_words=2)),
        (12, PrefixDoublingConfig(group_bytes=300, fan_out=3)),
    ],
)
def test_matches_brute_force_with_many_short_repeats(spark, window, doubling):
    rng = random.Random(window)
    separators = [" ", "\n", "\t ", "\x0b", "\r\n"]
    texts = {
        doc_id: "".join(
            rng.choice(["a", "é\xa0b"]) + rng.choice(separators)
            for _ in range(rng.randrange(90))
        )
        for doc_id in [*range(-20, 20), 2**62]
    }
    result = remove_repeated_passages(
        documents(spark, texts.items()).repartition(3), window, doubling
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_substring_dedup(texts, window)
    assert all(
        row.n_removed == sum(span.stop - span.start for span in row.removed_spans)
        for row in result
    )


def test_handles_edge_cases(spark):
    passage = random_text(1, 20)
    long_text = random_text(2, 200_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f" first\n{passage} last\n"),
        (3, None),
        (4, ""),
        (5, "a"),
        (5, "b"),
        (None, passage),
        (6, f"{long_text} {long_text}"),
        (7, "ha " * 50),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "N_WORDS")
    ).collect()
    assert preserves_conflicting_columns(result)
    assert row_multiset(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result
    ) == row_multiset(
        [
            (1, passage, 20, 0),
            (1, passage, 20, 0),
            (2, " first\nlast\n", 22, 20),
            (3, None, 0, 0),
            (4, "", 0, 0),
            (5, "a", 1, 0),
            (5, "b", 1, 0),
            (None, "", 20, 20),
            (6, f"{long_text} ", 400_000, 200_000),
            (7, "ha ", 50, 49),
        ]
    )


def test_compares_documents_with_duplicate_or_null_ids(spark, crowded):
    passage_a = random_text(1, 20)
    passage_b = random_text(2, 20)
    duplicate_text = random_text(3, 30)
    rows = [
        (1, f"a {passage_a}"),
        (1, f"b {passage_a}"),
        (None, f"c {passage_b}"),
        (None, f"d {passage_b}"),
        *[(2, duplicate_text)] * 50,
    ]
    result = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert row_multiset(result) == row_multiset(
        [(1, 0), (1, 20), (None, 0), (None, 20), *[(2, 0)] * 50]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, random_text(1, 30)), (2, random_text(2, 30))]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert row_multiset(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    ) == row_multiset(rows)


def test_prefix_doubling_continues_until_no_candidates_remain(spark):
    long_passage = random_text(1, 40)
    short_passage = random_text(2, 9)
    rows = [
        (1, f"x {long_passage}"),
        (2, f"{long_passage} y {short_passage}"),
        (3, short_passage),
        (4, random_text(3, 50)),
    ]
    assert dict(
        find_longest_repeats(
            documents(spark, rows), PrefixDoublingConfig(first_words=8)
        ).collect()
    ) == {1: 32, 2: 32, 3: 8}
