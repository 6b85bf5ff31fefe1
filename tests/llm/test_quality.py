import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cloakroom.llm import queries
from cloakroom.llm.additive_model import AdditiveModel, BoostingConfig
from cloakroom.llm.quality_classifier import QualityClassifier
from cloakroom.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import plan, table


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_rules_query_matches_reference_and_filters_low_quality_documents(spark, corpus):
    result = queries.quality_rules(spark, corpus.folder)
    rows = {row.doc_id: row for row in result.collect()}
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in corpus.texts.items()
    }
    labelled = [
        (rows[doc_id], quality)
        for doc_id, quality in corpus.sql("SELECT doc_id, quality FROM labels")
    ]
    assert (
        np.mean(
            [
                row.kept == bool(quality)
                for row, quality in labelled
                if not row.base_failed
            ]
        )
        > 0.98
    )
    assert not any(row.kept for row in rows.values() if row.base_failed)
    assert "Exchange" not in plan(result)


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("A sentence, and half of another. It ends", None),
        ("Fish & chips cost $4 at the harbour today.", None),
        ("これは文です。", None),
        ("no sentence at all", "punctuation"),
        ("BUY!! THIS!! NOW!!", "punctuation"),
        ("one### two$$$ three.", "punctuation"),
        ("Home | News | About us | Contact.", "navigation"),
        ("All Rights Reserved.", "boilerplate"),
        (f"A privacy policy {random_text(1, 30)}", None),
    ],
)
def test_line_rules(line, rule):
    assert QualityRules().failed_rule(line.encode()) == rule


def test_rules_clean_lines_first_and_handle_edge_cases(spark):
    body = random_text(1, 12)
    menu = "Home | News | Sport | Weather"
    long_text = random_text(2, 200_000)
    menus = "\n".join(
        " | ".join(split_words(random_text(seed, 6))) for seed in range(9)
    )
    rows = [
        (1, f"{menu}\n{body}\n"),
        (2, f"{menus}\n{body}"),
        (3, None),
        (3, None),
        (None, ""),
        (4, long_text),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "kept")
    ).collect()
    assert preserves_conflicting_columns(result)
    assert [(row.doc_id, row.text, row.kept, row.failed_lines) for row in result] == [
        (1, f"{body}\n", True, {"navigation": 1}),
        (2, body, False, {"navigation": 9}),
        (3, None, False, {}),
        (3, None, False, {}),
        (None, "", False, {}),
        (4, long_text, True, {}),
    ]
    assert apply_quality_rules(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "é\xa0😀 x\x0by\x1cz",
        "a\n \n \na\na\r\n",
        "x " * 6,
        "a b c d e " * 2 + random_text(1, 40),
    ],
)
def test_metrics_match_reference_on_edge_cases(text):
    assert QualityRules().judge(text.encode())[1:7] == reference_quality_metrics(text)


def test_classifier_is_accurate_on_held_out_labels(spark, corpus):
    rows = {
        row.doc_id: row
        for row in queries.quality_scores(spark, corpus.folder).collect()
    }
    assert rows.keys() == corpus.texts.keys()
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = corpus.sql("SELECT doc_id, quality FROM labels")
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in labels
                if rows[doc_id].held_out
            ]
        )
        > 0.97
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    pairwise_model, baseline_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean(pairwise_model.probabilities(features[3000:]).round() == labels[3000:])
        > 0.85
    )
    assert (
        np.mean(baseline_model.probabilities(features[3000:]).round() == labels[3000:])
        < 0.6
    )


def test_classifier_handles_edge_cases(spark):
    training_rows = [
        (doc_id, random_text(doc_id, 30) if doc_id % 2 else "spam ### " * 15)
        for doc_id in range(60)
    ]
    edge_cases = [
        (1, random_text(1, 30)),
        (70, None),
        (71, ""),
        (None, random_text(3, 100_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, training_rows + edge_cases), "score", "quality"
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (0, 1),
        (70, None),
        (None, 1),
        (71, 5),
        (999, 0),
    ]
    labels = table(spark, "doc_id bigint, quality int", label_rows)

    scored = QualityClassifier.fit(docs, labels, max_examples=50).score(docs).collect()
    assert preserves_conflicting_columns(scored)
    assert [row.predicted for row in scored[:60]] == [0, 1] * 30
    assert (
        scored[60].score == scored[1].score
        and scored[61].score == scored[62].score
        and scored[63].predicted == 1
    )

    untrained_model = QualityClassifier.fit(documents(spark, []), labels)
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert untrained_model.score(documents(spark, [])).collect() == []
