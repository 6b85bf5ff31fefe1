"""What to protect, and which way a value travels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """One sensitive column.

    ``tokengroup`` and ``tokentemplate`` tell the provider what kind of identifier it holds. ``dtype`` picks
    the cleaning mode: ``"int"``, ``"str"``, or anything else to strip white space only.
    """

    column: str
    tokengroup: str
    tokentemplate: str
    dtype: str = "text"


@dataclass(frozen=True)
class Direction:
    """A kind of request: the member that carries the question and the one that carries the answer."""

    name: str
    question: str
    answer: str


TOKENIZE = Direction("tokenize", question="data", answer="token")
DETOKENIZE = Direction("detokenize", question="token", answer="data")


def validate_rules(rules: Sequence[Rule], columns: Sequence[str]) -> None:
    """Refuse rules that would leave a sensitive column clear or tokenize it twice."""
    if not rules:
        raise ValueError("at least one rule is required")
    named = Counter(rule.column for rule in rules)
    if absent := [column for column in named if column not in columns]:
        raise ValueError(f"rules name absent columns: {absent}")
    if repeated := [column for column, times in named.items() if times > 1]:
        raise ValueError(f"several rules name the same column: {repeated}")
