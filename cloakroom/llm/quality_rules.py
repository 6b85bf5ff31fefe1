"""Rule-based quality filtering at the line and document level.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed. A document
is rejected if this removes too much of its text. A page of prose therefore only has its menu stripped, while a page
that is mostly menu is rejected. The approach follows Raffel et al., "Exploring the limits of transfer learning with a
unified text-to-text transformer", 2020, and Penedo et al., "The RefinedWeb dataset", 2023.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import arrow_batch_udf
from cloakroom.llm.columns import with_struct_fields
from cloakroom.llm.words import window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?…。！？؟।")

_REPEAT_WINDOW = 5
_MENU_SEPARATORS = tuple(f" {mark} ".encode() for mark in "|>/»›•·")
_REPEATED_PUNCTUATION = (b"!!", b"??")
# Common phrases from website UI elements and legal footers.
_BOILERPLATE = re.compile(
    rb"all rights reserved|licensed under|released under the .* license|privacy policy|terms of (use|service)"
    rb"|cookie (policy|settings)|(accept|uses?) cookies|enable javascript|javascript is (disabled|required)"
    rb"|skip to (main )?content|subscribe to our|click here|lorem ipsum"
)
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = (
    "text string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_share double, failed_lines map<string, int>"
)


class TextMetrics(NamedTuple):
    """Document-level word, character and repetition counts."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def count_bytes(text: bytes, byte_values: bytes) -> int:
    return len(text) - len(text.translate(None, byte_values))


def get_non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def measure(text: bytes, hashes: np.ndarray) -> TextMetrics:
    """Compute the metrics of ``text``, given the ``hashes`` of its words."""
    lines = get_non_blank_lines(text)
    return TextMetrics(
        len(hashes),
        _count_word_chars(text),
        count_bytes(text, SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(hashes),
    )


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))


def _count_repeated_words(hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(hashes, _REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    if not len(duplicate_indices):
        return 0
    start_offsets = np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    return (
        int(np.minimum(np.diff(start_offsets), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW
    )


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5
    # Maximum ratio of symbols and doubled exclamation or question marks to words in a line.
    max_mark_share: float = 0.3
    # Maximum ratio of menu separators, such as " | ", to words in a line.
    max_separator_share: float = 0.2
    # Longer lines that contain a boilerplate phrase are assumed to be prose that merely mentions it.
    max_boilerplate_words: int = 25

    def failed_rule(self, line: bytes) -> str | None:
        """Return the name of the first rule a non-blank line fails, or ``None`` if it passes them all."""
        word_count = len(line.split())
        separator_count = sum(map(line.count, _MENU_SEPARATORS))
        if separator_count > max(1, self.max_separator_share * word_count):
            return "navigation"
        if word_count <= self.max_boilerplate_words and _BOILERPLATE.search(
            line.lower()
        ):
            return "boilerplate"
        symbol_count = count_bytes(line, SYMBOLS) + sum(
            map(line.count, _REPEATED_PUNCTUATION)
        )
        if symbol_count > max(1, self.max_mark_share * word_count) or not any(
            terminator in line for terminator in SENTENCE_ENDS
        ):
            return "punctuation"
        return None

    def judge(self, text: bytes | None) -> tuple:
        """Evaluate one document and return its result row for :func:`apply_quality_rules`."""
        content = text or b""
        metrics = measure(content, word_hashes(content.split()))
        base_failed = (
            metrics.n_words < self.min_words
            or 100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        line_results = [
            (line, self.failed_rule(line) if line.strip() else None)
            for line in content.split(b"\n")
        ]
        cleaned = b"\n".join(line for line, rule in line_results if not rule)
        removed_fraction = (metrics.word_chars - _count_word_chars(cleaned)) / max(
            metrics.word_chars, 1
        )
        passed = not base_failed and removed_fraction <= self.max_lost_share
        failure_counts = sorted(
            Counter(rule for _, rule in line_results if rule).items()
        )
        cleaned_text = None if text is None else cleaned.decode(errors="replace")
        return (
            cleaned_text,
            *metrics,
            base_failed,
            passed,
            removed_fraction,
            failure_counts,
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from ``text`` and flag passing documents in ``kept``, without dropping or shuffling rows.

    These columns are computed on the original text:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    - ``base_failed``: whether the document has too few words or too many repeated ones. If so, ``kept`` is false.

    ``failed_lines`` counts the removed lines by rule, and ``lost_share`` is the fraction of ``word_chars`` removed.

    Null and empty texts are unchanged, have all-zero metrics and do not pass. Long texts are not truncated. A value
    equal to its threshold passes. Rows are evaluated independently, so ids and duplicates have no effect. Empty input
    produces empty output. Other columns are preserved unless their names collide with an added column.
    """
    return with_struct_fields(
        docs, arrow_batch_udf(rules.judge, _RESULT_SCHEMA)(F.col("text").cast("binary"))
    )
