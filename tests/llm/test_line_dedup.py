import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from cloakroom.llm import queries
from cloakroom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset


def within(left, right, max_edits):
    if left == right or not max_edits:
        return left == right
    pos = len(commonprefix([left, right]))
    return any(
        within(left[pos + i :], right[pos + j :], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def reference_line_dedup(texts, max_edits):
    seen_by_length = defaultdict(set)
    deduplicated = {}
    for doc_id, text in sorted(texts.items()):
        lines = []
        for line in text.split("\n"):
            candidates = (
                seen
                for delta in range(-max_edits, max_edits + 1)
                for seen in seen_by_length[len(line) + delta]
            )
            if not split_words(line) or not any(
                within(line, candidate, max_edits) for candidate in candidates
            ):
                lines.append(line)
            if split_words(line):
                seen_by_length[len(line)].add(line)
        deduplicated[doc_id] = "\n".join(lines)
    return deduplicated


def test_query_matches_brute_force(spark, corpus):
    result = queries.line_dedup(spark, corpus.folder)
    assert dict(result.select("doc_id", "text").collect()) == reference_line_dedup(
        corpus.texts, 1
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_on_randomly_edited_lines(spark, crowded, edits):
    rng, alphabet = random.Random(edits), "ab é😀"
    # Block sizes change at lengths 4, 16 and 64.
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 4, 5, 9, 16, 17, 31, 64, 65)
    ]
    for _ in range(350):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
            )
            line = (
                line[:pos]
                + rng.choice(["", "", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = {doc_id - 5: "\n".join(lines[doc_id::30]) for doc_id in range(30)}
    result = remove_repeated_lines(documents(spark, texts.items()), edits)
    assert dict(result.select("doc_id", "text").collect()) == reference_line_dedup(
        texts, edits
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 40_000)
    rows = [
        (1, "a first line\n\n \na first line!"),
        (1, "a first line\n\n \na first line!"),
        (None, "a first lime\nwithout an id"),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, f"{long_text[:150_000]}ü{long_text[150_000:]}\nits own"),
        (6, "tied\nleft"),
        (6, "tied\nright"),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines")
    ).collect()
    assert preserves_conflicting_columns(result)
    assert sorted(row.removed_lines for row in result if row.doc_id == 6) == [[], [0]]
    assert row_multiset(
        (row.doc_id, row.text, row.n_lines, row.removed_lines)
        for row in result
        if row.doc_id != 6
    ) == row_multiset(
        [
            (1, "a first line\n\n ", 4, [3]),
            (1, "a first line\n\n ", 4, [3]),
            (None, "without an id", 2, [0]),
            (2, None, 0, []),
            (3, "", 1, []),
            (4, long_text, 1, []),
            (5, "its own", 2, [0]),
        ]
    )


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
