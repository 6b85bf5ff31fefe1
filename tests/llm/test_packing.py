import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cloakroom.llm import queries
from cloakroom.llm.packing import (
    EvolutionConfig,
    Island,
    pack_documents,
    assign_pieces_to_sequences,
    assemble_sequences,
)
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, table

pytestmark = pytest.mark.usefixtures("vocabularies")


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = reference_token_ids(text)
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(stop - capacity, 0) : stop]
            yield doc_id, piece_index, stop - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_query_packs_all_pieces_with_low_padding(spark, corpus):
    result = queries.best_fit_packing(spark, corpus.folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(corpus.texts.items(), 1024)
    ]
    assert row_multiset(row[:5] for row in result) == row_multiset(expected)
    assert count_gapless_sequences(result, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in result) / 1024
    )


def test_evolutionary_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = np.sort(np.random.default_rng(0).integers(200, 520, 600))[::-1]
    [greedy_baseline] = Island(lengths, 1024, np.random.default_rng(0)).founders(1)
    rows = [(index, index, length) for index, length in enumerate(lengths.tolist())]
    pieces_df = table(spark, "piece_id bigint, doc_id bigint, length bigint", rows)
    result, repartitioned_result = (
        assign_pieces_to_sequences(
            pieces_df.repartition(n_partitions), 1024, EvolutionConfig(pool_size=200)
        )
        .join(pieces_df, "piece_id")
        .collect()
        for n_partitions in (1, 3)
    )
    assert len(result) == 600 and row_multiset(result) == row_multiset(
        repartitioned_result
    )
    assert count_gapless_sequences(result, 1024) < len(greedy_baseline.loads)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, encoder):
    two_piece_text = " a" * 31
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    rows += [(4, two_piece_text), (5, random_text(1, 9000))]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "piece_id"),
        encoder,
        capacity=16,
    )
    expected = list(reference_pieces(rows, 16))
    assert row_multiset(row[:5] for row in pieces_df.collect()) == row_multiset(
        expected
    )

    sequences = assemble_sequences(pieces_df).collect()
    assert len(sequences) == count_gapless_sequences(pieces_df.collect(), 16)
    assert row_multiset(
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 16])
    ) == row_multiset((piece[0], piece[4]) for piece in expected)


def test_empty_table(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []
