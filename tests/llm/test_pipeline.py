from collections import Counter

import pytest

import corpus_pipeline
from cloakroom.llm.scratch import store
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    reference_token_ids,
    random_language_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    footer = random_language_text("aa", 0, 6)
    text = random_language_text("aa", 1, 300)
    rows = [
        *[
            (100 + seed, random_language_text("ww", seed, 80), "ww", "web", 0)
            for seed in range(20)
        ],
        (1, f"{text}\n{footer}", "aa", "books", 0),
        (1, f"{text}\n{footer}", "aa", "books", 0),
        (2, f"{random_language_text('aa', 2, 50_000)}\n{footer}!", "aa", None, None),
        (3, f"{text} {footer}".upper(), None, "books", 0),
        (4, None, "aa", "web", None),
        (5, "", None, "web", 0),
        (None, "12 34", "aa", "web", 0),
    ]
    docs = input_df = with_conflicting_columns(
        documents(spark, rows, EXTRA_COLUMNS_DDL), "score", "size", "copy"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes and preserves_conflicting_columns(
            docs.collect()
        )
        docs = store(stage(spark, docs, ""))
        stage_outputs[name] = [row for row in docs.collect() if row.doc_id < 100]

    assert sorted(row.doc_id for row in stage_outputs["language_id"]) == [1, 1, 2, 3]
    assert {row.lang for row in stage_outputs["language_id"]} == {"aa"}
    assert {
        row.doc_id for row in stage_outputs["line_dedup"] if footer in row.text
    } == {1}
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert sorted(row.doc_id for row in stage_outputs["simhash_dedup"]) == [1, 2]
    assert Counter(row.doc_id for row in stage_outputs["source_mixing"])[1] == 2
    expected_token_count = sum(
        len(reference_token_ids(row.text)) for row in stage_outputs["source_mixing"]
    )
    assert (
        sum(row.length for row in stage_outputs["best_fit_packing"])
        == expected_token_count
    )


def test_sample_corpus_packs_with_low_padding(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus.folder).drop("ids").collect()
    assert len({row.doc_id for row in pieces}) > 0.7 * len(corpus.texts)
    assert sum(row.length for row in pieces) > 0.99 * 1024 * len(
        {row.sequence_id for row in pieces}
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
