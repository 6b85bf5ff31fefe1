import zlib

import numpy as np
import pytest

from cloakroom.llm import queries
from cloakroom.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    random_language_text,
    with_conflicting_columns,
)

# Synthetic languages used only in tests.
LANGUAGES = ("aa", "ww")


def make_labelled_documents(spark, extra_rows=()):
    examples = [
        (seed, random_language_text(lang, seed, 60), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    return documents(spark, [*examples, *extra_rows], ", lang string")


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    rows = queries.language_id(spark, corpus.folder).collect()
    lang_by_doc_id = dict(corpus.sql("SELECT doc_id, lang FROM documents"))
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_rejects_low_margin_predictions_and_handles_edge_cases(spark):
    identifier = LanguageIdentifier.fit(
        make_labelled_documents(
            spark, [(1, None, "xx"), (2, "12 ?", "yy"), (None, "abc", None)]
        )
    )
    assert identifier.dictionaries.keys() == set(LANGUAGES)

    mostly_ww_text = f"{random_language_text('aa', 101, 2000)} {random_language_text('ww', 102, 100_000)}"
    ambiguous_text = f"{random_language_text('aa', 103, 3000)} {random_language_text('ww', 103, 3000)}"
    texts = [
        random_language_text("aa", 100, 50).upper(),
        mostly_ww_text,
        "совсем другой язык",
        None,
        "",
        "12 + 3",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*texts, ambiguous_text]]), "score"
    )
    *rows, ambiguous_row = identifier.identify(docs).collect()
    assert preserves_conflicting_columns(rows) and ambiguous_row.rejected
    expected = [
        ("aa", False),
        ("ww", False),
        ("aa", True),
        ("und", True),
        ("und", True),
        ("und", True),
    ]
    assert [(row.lang_pred, row.rejected) for row in rows] == expected


def test_handles_zero_one_and_too_many_languages(spark):
    docs = make_labelled_documents(spark)
    empty_identifier = LanguageIdentifier.fit(docs.limit(0))
    assert {row.lang_pred for row in empty_identifier.identify(docs).collect()} == {
        "und"
    }
    assert empty_identifier.identify(docs.limit(0)).collect() == []
    assert {
        row[-3:] for row in LanguageIdentifier({"aa": b""}).identify(docs).collect()
    } == {("aa", 1.0, False)}
    with pytest.raises(ValueError, match="more than 1"):
        LanguageIdentifier.fit(docs, max_languages=1)
