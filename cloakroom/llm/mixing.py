"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted ``floor(rate)`` times, plus once
more if its normalised hash is below the fractional part of the rate. Documents are never sorted or grouped, and the
result is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.columns import (
    WORD_PATTERN,
    deterministic_uniform,
    own,
    restore_columns,
    stash_columns,
)
from cloakroom.llm.scratch import store
from cloakroom.operators.lookup import lookup_join
from cloakroom.operators.ordering import number_rows

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to zero."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = number_rows(
            sources,
            [F.asc_nulls_last("source")],
            "turn",
            max_rows=sources.count(),
            store=store,
        )
        weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
        return ranked_sources.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


@dataclass(frozen=True)
class SourceMix:
    """A weighted mix of sources totalling ``total_share`` times the corpus size, as measured by ``size``.

    The total is allocated by weight, with each source capped at ``max_rate`` times its own size. Any excess is
    redistributed by weight to the uncapped sources. If every source is capped, the mix is smaller than requested.
    """

    weighting: Weighting
    total_share: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    size: Callable[[Column], Column] = word_count

    def targets(self, docs: DataFrame) -> DataFrame:
        """Return ``source``, ``source_size``, ``weight``, ``target`` and ``rate`` for any number of sources."""
        source_sizes = store(
            docs.groupBy("source").agg(
                F.sum(self._size(F.col("text"))).alias("source_size")
            )
        )
        sources = store(
            self.weighting(source_sizes).select("source", "source_size", "weight")
        )
        size_cap = F.col("source_size") * float(self.max_rate)
        weight = F.col("weight")
        target = F.least(size_cap, weight * self._level(sources, size_cap, weight))
        rate = F.least(
            F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
            F.lit(float(self.max_rate)),
        )
        return sources.withColumns({"target": target, "rate": rate})

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` and ``copies`` to each row, along with its source's ``source_size``, ``target`` and ``rate``.

        Null is treated as a source of its own. Null and empty texts have size zero, and a source of size zero has rate
        zero. Long texts are not truncated. Duplicate rows each count towards the size and get the same number of
        copies, because sampling uses a hash of id and text, either of which may be null. Empty input produces empty
        output. Other columns are preserved unless their names collide with an added column.
        """
        # Wrap the source in a struct to make the join null-safe.
        join_key = F.struct("source")
        rates = self.targets(docs).select(
            join_key.alias("key"), "source_size", "target", "rate"
        )
        docs_with_rates = lookup_join(
            stash_columns(docs, key=join_key), rates, ["key"], max_entries=rates.count()
        )
        sample_value = deterministic_uniform(
            F.lit(self.seed), own("doc_id"), own("text")
        )
        copies = F.floor("rate") + (
            sample_value < F.col("rate") - F.floor("rate")
        ).cast("int")
        source_columns = {
            name: F.col(name) for name in ("source_size", "target", "rate")
        }
        return restore_columns(
            docs_with_rates,
            size=self._size(own("text")),
            **source_columns,
            copies=copies.cast("int"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each :meth:`plan` row repeated ``copies`` times, with a zero-based ``copy`` index."""
        copy_indices = F.transform(
            F.array_repeat(F.lit(0), F.col("copies")), lambda _, i: i
        )
        return self.plan(docs).withColumn("copy", F.explode(copy_indices))

    def _size(self, text: Column) -> Column:
        return F.coalesce(self.size(text), F.lit(0)).cast("bigint")

    def _level(self, sources: DataFrame, size_cap: Column, weight: Column) -> float:
        """Find the target size per unit weight by water-filling: raise it until uncapped sources absorb the excess."""
        level, prev_num_capped = 0.0, None
        while True:
            is_capped = size_cap <= weight * level
            remaining_budget = F.sum(
                F.col("source_size") * float(self.total_share)
                - F.when(is_capped, size_cap).otherwise(0.0)
            )
            uncapped_weight = F.sum(F.when(~is_capped, weight))
            num_capped, next_level = sources.agg(
                F.count_if(is_capped), F.try_divide(remaining_budget, uncapped_weight)
            ).first()
            if next_level is None or num_capped == prev_num_capped:
                return level
            level = max(level, next_level)
            prev_num_capped = num_capped
