"""Base interface for token providers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.rules import Direction, Rule


class TokenProvider(ABC):
    """A deterministic mapping between plaintext values and tokens."""

    # Whether resolving a value is cheaper than a shuffle, so rows should be resolved in their existing partitions.
    answers_in_place = False

    @abstractmethod
    def resolve(self, requests_df: DataFrame, direction: Direction) -> DataFrame:
        """Add the ``direction.answer`` column, null for unresolved values, and keep all other columns.

        ``requests_df`` has ``tokengroup``, ``tokentemplate`` and ``direction.question``. Each row is resolved
        independently, so callers should deduplicate first.
        """

    def dictionary(
        self, values_df: DataFrame, rule: Rule, direction: Direction
    ) -> DataFrame:
        """Return a lookup table with one row per input value, covering at least the single-column ``values_df``."""
        requests_df = build_requests(values_df.dropna().distinct(), rule)
        return self.resolve(requests_df, direction).select(
            direction.question, direction.answer
        )


def build_requests(values_df: DataFrame, rule: Rule) -> DataFrame:
    """Build request rows by adding the rule's token group and template to each value."""
    return values_df.withColumns(
        {
            "tokengroup": F.lit(rule.tokengroup),
            "tokentemplate": F.lit(rule.tokentemplate),
        }
    )
