"""FF1 format-preserving encryption of decimal strings (NIST SP 800-38G) using Spark's built-in AES functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import evaluate_once
from cloakroom.session import local_table

# The standard requires at least a million possible values; up to 18 digits, a round needs only 8 bytes of its MAC.
SUPPORTED_LENGTHS = range(6, 19)

_FEISTEL_ROUNDS = 10
_BLOCK_BYTES = 16
# Up to this length, there are at most a million possible inputs across all rounds.
_MAX_PRECOMPUTED_LENGTH = 10
_RUN = 1000


@dataclass(frozen=True)
class FF1:
    """FF1 cipher for strings of ``length`` digits.

    Each of the ten Feistel rounds derives a mask from one half of the digits. For short strings, every possible
    mask is precomputed and broadcast, so a row costs ten hash lookups instead of ten AES calls.
    """

    key: Column
    tweak: bytes
    length: int

    def __post_init__(self) -> None:
        if self.length not in SUPPORTED_LENGTHS:
            raise ValueError(
                f"length must be between {SUPPORTED_LENGTHS[0]} and {SUPPORTED_LENGTHS[-1]}"
            )

    def apply(
        self, df: DataFrame, digits: Column, output_col: str, *, decrypt: bool = False
    ) -> DataFrame:
        """Encrypt or decrypt ``digits`` into ``output_col``; anything but ``length`` ASCII digits yields null."""
        moduli = [10**width for width in self._widths]
        left = F.col("_left")
        right = F.col("_right")
        mask = F.col("_mask")
        number = F.when(
            digits.rlike(rf"\A[0-9]{{{self.length}}}\z"), digits.cast("bigint")
        )
        df = df.withColumn("_right", number)
        df = df.withColumns(
            {"_left": F.expr(f"_right div {moduli[1]}"), "_right": right % moduli[1]}
        )

        mask_lookup = (
            F.broadcast(self._all_masks(df.sparkSession))
            if self.length <= _MAX_PRECOMPUTED_LENGTH
            else None
        )
        for round_no in (
            reversed(range(_FEISTEL_ROUNDS)) if decrypt else range(_FEISTEL_ROUNDS)
        ):
            df = df.withColumn(
                "_input", (left if decrypt else right) + (round_no << self._half_bits)
            )
            if mask_lookup is None:
                df = df.withColumn(
                    "_mask", self._mask(F.hex(self._mac(F.col("_input"))).substr(1, 16))
                )
            else:
                df = df.join(mask_lookup, "_input", "left")
            modulus = F.lit(moduli[round_no % 2])
            halves = (
                (F.pmod(right - mask, modulus), left)
                if decrypt
                else (right, F.pmod(left + mask, modulus))
            )
            df = df.withColumns(dict(zip(("_left", "_right"), halves))).drop(
                "_input", "_mask"
            )
        result = F.lpad((left * moduli[1] + right).cast("string"), self.length, "0")
        return df.withColumn(output_col, result).drop("_left", "_right")

    @property
    def _widths(self) -> tuple[int, int]:
        return self.length // 2, self.length - self.length // 2

    @property
    def _half_bits(self) -> int:
        """Bit width of one half. A round's input packs a one-byte round number, then a half, into one integer."""
        return 8 * math.ceil((10 ** self._widths[1] - 1).bit_length() / 8)

    def _mac(self, round_input: Column) -> Column:
        """Compute the CBC-MAC over the cipher parameters, the tweak and the round input."""
        input_bytes = self._half_bits // 8 + 1
        prefix = (
            bytes([1, 2, 1, 0, 0, 10, _FEISTEL_ROUNDS, self._widths[0]])
            + self.length.to_bytes(4, "big")
            + len(self.tweak).to_bytes(4, "big")
            + self.tweak
            + bytes(-(len(self.tweak) + input_bytes) % _BLOCK_BYTES)
        )
        message = F.concat(
            F.lit(prefix), F.unhex(F.lpad(F.hex(round_input), 2 * input_bytes, "0"))
        )
        # Spark always appends a padding block, so the MAC is the second-to-last block.
        return F.substring(
            F.aes_encrypt(
                message, self.key, F.lit("CBC"), iv=F.lit(bytes(_BLOCK_BYTES))
            ),
            -2 * _BLOCK_BYTES,
            _BLOCK_BYTES,
        )

    def _mask(self, mac_prefix: Column) -> Column:
        """Convert a MAC's first eight bytes from hex to decimal, keeping only the trailing digits that affect a half."""
        return F.substring(
            F.conv(mac_prefix, 16, 10), -self._widths[1], self._widths[1]
        ).cast("int")

    def _all_masks(self, spark: SparkSession) -> DataFrame:
        """Precompute the ``_mask`` for every possible ``_input``.

        Every MAC is the encryption of the same base block with the input XORed into its last bytes. Decrypting the
        MAC of zero recovers that block, after which a single ECB call computes a whole batch of MACs.
        """
        ecb = F.lit("ECB")
        padded_mac = F.concat(
            self._mac(F.lit(0)), F.aes_encrypt(F.lit(b""), self.key, ecb)
        )
        batch_starts = [
            {"start": (round_no << self._half_bits) + half}
            for round_no in range(_FEISTEL_ROUNDS)
            for half in range(0, 10 ** self._widths[1 - round_no % 2], _RUN)
        ]
        batches = local_table(spark, batch_starts, "start bigint").withColumn(
            "block", evaluate_once(F.hex(F.aes_decrypt(padded_mac, self.key, ecb)))
        )

        def build_block(round_input: Column) -> Column:
            suffix = (
                F.conv(F.substring("block", 25, 8), 16, 10)
                .cast("bigint")
                .bitwiseXOR(round_input)
            )
            return F.concat(F.substring("block", 1, 24), F.lpad(F.hex(suffix), 8, "0"))

        start = F.col("start")
        blocks = F.unhex(
            F.array_join(
                F.transform(F.sequence(start, start + _RUN - 1), build_block), ""
            )
        )
        mac_prefixes = F.regexp_extract_all(
            F.hex(F.aes_encrypt(blocks, self.key, ecb)), F.lit("(.{16}).{16}"), 1
        )
        macs = batches.select(
            start,
            F.posexplode_outer(F.slice(mac_prefixes, 1, _RUN)).alias(
                "index", "mac_start"
            ),
        )
        return macs.select(
            (start + F.col("index")).alias("_input"),
            self._mask(F.col("mac_start")).alias("_mask"),
        )
