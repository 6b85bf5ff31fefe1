"""A token provider that looks up existing tokens in a vault table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.keys import TOKEN_KEY, VALUE_KEY
from cloakroom.operators.tables import unique_value_per_key
from cloakroom.providers.base import TokenProvider
from cloakroom.rules import TOKENIZE, Direction, Rule


def vault_entries(vault: DataFrame) -> DataFrame:
    """Return the vault's ``tokengroup``, ``token`` and ``data``, dropping rows with nulls but keeping duplicates."""
    return vault.select(
        "tokengroup", "token", F.col("original_value").alias("data")
    ).dropna()


def tokens_by_value(vault: DataFrame) -> DataFrame:
    """Return one token per token group and plaintext value, choosing the bytewise smallest for determinism."""
    return vault_entries(vault).groupBy(VALUE_KEY).agg(F.min("token").alias("token"))


def values_by_token(vault: DataFrame) -> DataFrame:
    """Return the plaintext value of each token, excluding ambiguous tokens that map to multiple values."""
    return unique_value_per_key(
        vault_entries(vault), TOKEN_KEY, F.col("data"), "data"
    ).dropna()


@dataclass(frozen=True)
class VaultProvider(TokenProvider):
    """Resolves requests by joining a table of ``tokengroup``, ``token`` and ``original_value``, ignoring templates."""

    vault: DataFrame

    def resolve(self, requests: DataFrame, direction: Direction) -> DataFrame:
        return requests.join(
            self._answers(direction),
            VALUE_KEY if direction == TOKENIZE else TOKEN_KEY,
            "left",
        )

    def dictionary(
        self, values: DataFrame, rule: Rule, direction: Direction
    ) -> DataFrame:
        lookup_df = self._answers(direction).filter(
            F.col("tokengroup") == rule.tokengroup
        )
        return lookup_df.select(direction.question, direction.answer)

    @contextmanager
    def cached(self, direction: Direction) -> Iterator[None]:
        """Persist the lookup table within the context to avoid recomputing it for each run or micro-batch."""
        lookup_df = self._answers(direction).persist()
        try:
            yield
        finally:
            lookup_df.unpersist()

    def _answers(self, direction: Direction) -> DataFrame:
        return (
            tokens_by_value(self.vault)
            if direction == TOKENIZE
            else values_by_token(self.vault)
        )
