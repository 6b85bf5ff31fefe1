"""Token providers that compute tokens in Spark from a secret key, without calling an external service."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.ff1 import FF1
from cloakroom.providers.base import TokenProvider
from cloakroom.rules import DETOKENIZE, Direction
from cloakroom.session import local_table

_SHA256_BLOCK = 64
_DIGEST_LENGTH = 32


def _secret_column(spark: SparkSession, value: bytes) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would expose it in query plans and event logs."""
    return local_table(spark, [{"secret": value}], "secret binary").scalar()


@dataclass(frozen=True)
class CipherProvider(TokenProvider):
    """Generates reversible tokens using FF1 format-preserving encryption.

    Values that are not exactly ``length`` ASCII digits get a null token.
    """

    key: bytes = field(repr=False)
    tweak: bytes = field(default=b"", repr=False)
    length: int = 9

    answers_in_place = True

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32):
            raise ValueError("an AES key has 16, 24 or 32 bytes")

    def resolve(self, requests: DataFrame, direction: Direction) -> DataFrame:
        cipher = FF1(
            _secret_column(requests.sparkSession, self.key), self.tweak, self.length
        )
        return cipher.apply(
            requests,
            F.col(direction.question),
            direction.answer,
            decrypt=direction == DETOKENIZE,
        )


@dataclass(frozen=True)
class DigestProvider(TokenProvider):
    """Generates one-way tokens for values of any format using HMAC-SHA256 truncated to 128 bits.

    Detokenization requires a vault lookup.
    """

    key: bytes = field(repr=False)

    answers_in_place = True

    def resolve(self, requests: DataFrame, direction: Direction) -> DataFrame:
        if direction == DETOKENIZE:
            raise ValueError(
                "digest tokens cannot be reversed; look them up in the vault that recorded them"
            )
        key = (
            self.key
            if len(self.key) <= _SHA256_BLOCK
            else hashlib.sha256(self.key).digest()
        )
        inner_key, outer_key = (
            _secret_column(
                requests.sparkSession,
                bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK, b"\0")),
            )
            for pad in (0x36, 0x5C)
        )
        message = F.concat("tokengroup", F.lit("\0"), "data").cast("binary")
        inner_hash = F.unhex(F.sha2(F.concat(inner_key, message), 256))
        return requests.withColumn(
            "token",
            F.sha2(F.concat(outer_key, inner_hash), 256).substr(1, _DIGEST_LENGTH),
        )
