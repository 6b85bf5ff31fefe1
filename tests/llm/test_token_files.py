import struct
import zlib

import pyarrow.parquet as pq
import pytest

from cloakroom.llm import queries
from cloakroom.llm.token_files import TokenFileLayout, TokenFiles
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, plan


def test_query_matches_reference_tokenizer(spark, corpus):
    expected, start = [], 0
    for doc_id, text in corpus.texts.items():
        ids = reference_token_ids(text, "word_bpe_49k.json")
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert row_multiset(queries.token_output(spark, corpus.folder)) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_selective_reads(
    spark, crowded, encoder, tmp_path, encoding, stored_as
):
    texts = [random_text(doc_id, 60) for doc_id in range(600)]
    files = TokenFiles(spark, tmp_path / "tokens")
    layout = TokenFileLayout(encoding, row_group_bytes=8192, page_bytes=1024)
    files.write(
        documents(spark, reversed(list(enumerate(texts)))), encoder, layout=layout
    )

    parts = [
        pq.ParquetFile(path)
        for path in sorted((tmp_path / "tokens/documents").glob("part-*"))
    ]
    assert len(parts) > 1 and parts[0].num_row_groups > 1
    assert [
        doc_id for part in parts for doc_id in part.read()["doc_id"].to_pylist()
    ] == list(range(600))
    row_group = parts[0].metadata.row_group(0)
    columns = {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }
    assert stored_as in columns["ids.list.element"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    stream = [token_id for text in texts for token_id in reference_token_ids(text)]
    for start, stop in [
        (0, 1),
        (500, 40_000),
        (len(stream) - 3, len(stream) + 9),
        (7, 7),
        (10**9, 10**10),
    ]:
        assert [
            token_id
            for row in sorted(files.tokens(start, stop).collect())
            for token_id in row.ids
        ] == stream[start:stop]
    assert "ids" not in plan(files.documents().select("doc_id", "start"))


def test_handles_edge_cases(spark, encoder, tmp_path):
    rows = [
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 100_000)),
        (None, "no id"),
    ]
    files = TokenFiles(spark, tmp_path / "tokens")
    files.write(
        with_conflicting_columns(documents(spark, rows), "ids", "offset"),
        encoder,
        metadata=["ids", "a.b`c"],
    )
    stored = files.documents().orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored] == [
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ]
    assert {tuple(row.metadata) for row in stored} == {("own", "own")}
    with pytest.raises(FileExistsError):
        files.write(documents(spark, rows), encoder)


def test_empty_table(spark, encoder, tmp_path):
    files = TokenFiles(spark, tmp_path / "tokens")
    files.write(documents(spark, []), encoder)
    assert files.documents().collect() == files.tokens(0, 5).collect() == []
