"""Data skew tests on a synthetic corpus dominated by duplicates of a single row."""

import pytest
from pyspark.sql import functions as F

from cloakroom.llm.line_dedup import remove_repeated_lines
from cloakroom.llm.simhash import drop_near_duplicates
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.token_files import TokenFiles
from tests.llm.corpus import documents, reference_token_ids
from tests.support import row_multiset, plan

pytestmark = pytest.mark.usefixtures("crowded")

REPEATS = 40_000
REPEATED_TEXT = "a line here\na line there"
OTHER_DOCS = [(1, "something else"), (2, "and more")]


@pytest.fixture
def docs(spark):
    duplicates_df = spark.range(0, REPEATS, numPartitions=16).select(
        F.lit(None).cast("bigint"), F.lit(REPEATED_TEXT)
    )
    return documents(spark, OTHER_DOCS).union(duplicates_df)


def is_balanced_across_partitions(df):
    return max(row_multiset(df.select(F.spark_partition_id())).values()) < REPEATS / 2


def test_line_dedup_handles_duplicate_rows_without_skew(docs):
    result = remove_repeated_lines(docs)
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(
        [*OTHER_DOCS, *[(None, "a line here")] * REPEATS]
    )
    assert is_balanced_across_partitions(result)


def test_substring_dedup_handles_duplicate_rows_without_skew(docs):
    result = remove_repeated_passages(docs, window=2)
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(
        [*OTHER_DOCS, *[(None, "a line here\nthere")] * REPEATS]
    )
    assert is_balanced_across_partitions(result)


def test_simhash_dedup_uses_salting_and_keeps_one_duplicate(docs):
    result = drop_near_duplicates(docs)
    assert "_salt" in plan(result)
    assert row_multiset(result) == row_multiset([*OTHER_DOCS, (None, REPEATED_TEXT)])


def test_duplicate_rows_are_sharded_across_token_files(spark, docs, encoder, tmp_path):
    files = TokenFiles(spark, tmp_path / "tokens")
    files.write(docs, encoder)
    offset = sum(len(reference_token_ids(text)) for _, text in OTHER_DOCS)
    length = len(reference_token_ids(REPEATED_TEXT))
    starts_df = files.documents().filter("doc_id IS NULL").select("start")
    assert row_multiset(starts_df) == row_multiset(
        zip(range(offset, offset + REPEATS * length, length))
    )
    assert (
        max(
            row_multiset(
                spark.read.parquet(str(tmp_path / "tokens/documents")).select("shard")
            ).values()
        )
        < REPEATS / 2
    )
