import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cloakroom.llm import queries
from cloakroom.llm.simhash import (
    choose_parity_bits,
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, table


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_query_matches_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus.texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]
    assert row_multiset(queries.simhash_dedup(spark, corpus.folder)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "parity_bits"), [(0, 5), (2, 5), (2, 6), (3, 5), (5, 4)]
)
def test_finds_each_hamming_pair_exactly_once(spark, distance, parity_bits):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    # Cover bit positions that collide when the fingerprint is folded.
    values += [1 | 1 << 31, 1 << 63 | 2, 1 << 63 | 1]
    signed = sorted(set(np.array(values, np.uint64).view(np.int64).tolist()))
    expected = [
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    fingerprints = table(spark, "fingerprint bigint", [(value,) for value in signed])
    assert row_multiset(
        find_hamming_pairs(fingerprints, distance, parity_bits)
    ) == row_multiset(expected)


def test_parity_bits_increase_with_corpus_size_and_decrease_with_distance():
    assert [
        choose_parity_bits(count, 2) for count in (0, 10**6, 10**9, 3 * 10**10)
    ] == [5, 5, 5, 6]
    assert [choose_parity_bits(10**12, distance) for distance in (3, 5, 8)] == [6, 5, 4]


def test_removes_near_duplicates_and_handles_edge_cases(spark, crowded):
    text = random_text(1, 1500)
    long_text = random_text(2, 150_000)
    candidates = [(100 + seed, f"{text} {random_text(seed, 15)}") for seed in range(40)]
    near_duplicates = [
        row
        for row in candidates
        if (reference_fingerprint(row[1]) ^ reference_fingerprint(text)).bit_count()
        <= 2
    ]
    assert len({reference_fingerprint(text) for _, text in near_duplicates}) > 1
    edge_cases = [
        (1, None),
        (2, " \n"),
        (3, "Two WORDS"),
        (3, "Two WORDS"),
        (4, "two\twords"),
        (None, "two words"),
    ]
    rows = [*edge_cases, (None, "alone"), (5, long_text), (5, text), *near_duplicates]
    docs = with_conflicting_columns(documents(spark, rows))

    groups = find_near_duplicate_groups(docs).collect()
    components = [1, 1, 3, 3, 3, 3, None, 5, 5, *[5] * len(near_duplicates)]
    assert row_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == row_multiset(
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(rows, components)
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert preserves_conflicting_columns(deduplicated)
    assert row_multiset(row[:2] for row in deduplicated) == row_multiset(
        [(1, None), (3, "Two WORDS"), (None, "alone"), (5, long_text), (5, text)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
