"""Mergeable sketches for cardinality estimation, membership tests and heavy-hitter detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.payloads import BATCH_ITEMS
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.tables import unpivot_tokens, unpivot_values, union_batches
from cloakroom.rules import Rule

# Both give a standard error of about 0.6%.
_HLL_LOG_SIZE = 15
_THETA_LOG_SIZE = 15

# Allocating 16 bits per token and setting 5 gives a false positive rate of about 0.5%.
_TOKENS_PER_WORD = 4
_BITS_PER_TOKEN = 5

_BUCKETS_PER_HEAVY_HITTER = 16


def service_load(df: DataFrame, rules: Sequence[Rule], period: Column) -> DataFrame:
    """Count values and estimate distinct values and service calls by domain and ``period``, with an ``all`` rollup."""
    values = unpivot_values(df, rules, period.alias("period")).dropna(subset="data")
    sketches = values.groupBy("domain", "period").agg(
        F.count("*").alias("value_rows"),
        F.hll_sketch_agg(F.xxhash64("data"), _HLL_LOG_SIZE).alias("sketch"),
    )
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("domain", "period")
        .agg(
            F.sum("value_rows").alias("value_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .withColumn("call_estimate", F.ceil(F.col("distinct_estimate") / BATCH_ITEMS))
    )


def build_token_sketches(master: DataFrame, vault: DataFrame) -> DataFrame:
    """Build one theta ``sketch`` of the distinct tokens per ``side`` and ``tokengroup``."""
    side_dfs = [
        df.select(F.lit(side).alias("side"), "tokengroup", "token").dropna()
        for side, df in (("master", master), ("vault", vault))
    ]
    # Hash first so that empty tokens are counted; the sketch would skip an empty string.
    sketch = F.theta_sketch_agg(F.xxhash64("token"), _THETA_LOG_SIZE)
    return (
        union_batches(side_dfs)
        .groupBy("side", "tokengroup")
        .agg(sketch.alias("sketch"))
    )


def estimate_token_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tokens per group for each side, their union and their intersection.

    ``sketches`` may come from any number of loads.
    """

    def merge_sketches(condition: Column) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("sketch")), _THETA_LOG_SIZE)

    master_sketch = merge_sketches(F.col("side") == "master")
    vault_sketch = merge_sketches(F.col("side") == "vault")
    estimates = sketches.groupBy("tokengroup").agg(
        F.theta_sketch_estimate(master_sketch).alias("master_estimate"),
        F.theta_sketch_estimate(vault_sketch).alias("vault_estimate"),
        F.theta_sketch_estimate(merge_sketches(F.lit(True))).alias("union_estimate"),
        F.theta_sketch_estimate(
            F.theta_intersection(master_sketch, vault_sketch)
        ).alias("shared_estimate"),
    )
    return estimates.withColumn(
        "shared_estimate",
        F.least("shared_estimate", "master_estimate", "vault_estimate"),
    )


def bloom_word_count(max_tokens: int) -> int:
    """Return the number of 64-bit words a Bloom filter needs to hold ``max_tokens`` tokens."""
    return max_tokens // _TOKENS_PER_WORD + 1


def build_bloom_filter(tokens: DataFrame, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter over ``domain`` and ``token``, as a table of ``word`` indexes and their ``bits``.

    The filter is built and queried as a distributed DataFrame, so it does not need to fit on a single machine.
    """
    return tokens.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )


def screen(
    tokens: DataFrame, bloom_filter: DataFrame, num_words: int, output_column: str
) -> DataFrame:
    """Test distinct tokens against the Bloom filter; ``output_column`` is false if definitely absent, else true."""
    joined_df = lookup_join(
        tokens.withColumn("word", _bloom_word_index(num_words)),
        bloom_filter,
        ["word"],
        hot_keys=(),
        max_entries=num_words,
    )
    unset_bits = _bloom_bit_mask().bitwiseAND(
        F.bitwise_not(F.coalesce("bits", F.lit(0)))
    )
    return joined_df.select(*tokens.columns, (unset_bits == 0).alias(output_column))


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("domain", "token"), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    """Return a token's bit mask, taking each bit position from a separate 6-bit slice of a second hash."""
    token_hash = F.xxhash64("token", "domain", F.lit("bits"))
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(token_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_TOKEN)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [F.call_function("shiftleft", one, position) for position in positions],
    )


def find_frequent_tokens(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return tokens that account for at least ``1 / one_in`` of their column's non-null values, with exact counts.

    The first pass counts rows per hash bucket. Only a frequent bucket can contain a frequent token, and each column
    has at most ``one_in`` such buckets, so the second pass counts few tokens and shuffles very little data.
    """
    tokens = unpivot_tokens(df, columns).withColumn(
        "bucket", F.pmod(F.hash("token"), _BUCKETS_PER_HEAVY_HITTER * one_in)
    )
    is_frequent = F.col("rows") * one_in >= F.col("domain_rows")
    frequent_buckets = (
        tokens.groupBy("domain", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn("domain_rows", F.sum("rows").over(Window.partitionBy("domain")))
        .filter(is_frequent)
        .drop("rows")
    )
    candidates = lookup_join(
        tokens,
        frequent_buckets,
        ["domain", "bucket"],
        "inner",
        max_entries=one_in * len(columns),
    )
    counts = candidates.groupBy("domain", "token", "domain_rows").agg(
        F.count("*").alias("rows")
    )
    return counts.filter(is_frequent).select("domain", "token", "rows", "domain_rows")
