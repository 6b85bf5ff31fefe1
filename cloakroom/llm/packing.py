"""Pack tokenized documents into as few fixed-length sequences as possible, using a grouping genetic algorithm.

Pieces that fill a sequence need no packing. The rest are ranked by length and distributed round-robin to *pools* of
bounded size, so each pool has the same length distribution as the corpus. Each pool is evolved on several *islands* in
separate tasks, and after each epoch every island's best packing migrates to the next island.

The crossover follows Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996: inject well-filled bins
from one parent into the other, remove the bins that now hold duplicates, and reinsert the displaced pieces by best fit.
Every population is seeded with best-fit decreasing and retains its best packing (elitism), so no pool ends up worse
than that baseline.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.columns import text_bytes
from cloakroom.llm.encoding import ID_BYTES, Encoder, packed
from cloakroom.llm.scratch import get_shuffle_partitions, store
from cloakroom.operators.ordering import number_rows

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKING_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, n_bins bigint, spread bigint"
_UNASSIGNED_BIN = -1


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings per pool of up to ``pool_size`` pieces; each island produces ``children`` offspring per epoch."""

    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.epochs, self.population - 1) < 1:
            raise ValueError(
                "pool_size, islands and epochs must be positive, and a population needs two members"
            )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``. Only
    documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full. ``ids`` holds
    token ids as little-endian unsigned 32-bit integers, ``start`` is their position in the document and ``offset`` is
    their position in the sequence. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just the end token, and long texts are not truncated. Every row is packed,
    including duplicates and rows with a null id. Ties in piece length are broken by id. Empty input produces empty
    output. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    split_docs = texts.mapInArrow(
        partial(_split_into_pieces, encoder=encoder, capacity=capacity), _PIECE_SCHEMA
    )
    pieces = store(split_docs.withColumn("piece_id", F.monotonically_increasing_id()))

    is_full = F.col("length") == capacity
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0)}
    )
    short_pieces = pieces.filter(~is_full)
    assigned_pieces = short_pieces.join(
        store(assign_pieces_to_sequences(short_pieces.drop("ids"), capacity, config)),
        "piece_id",
    )
    return assigned_pieces.unionByName(full_pieces).drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``piece_id``, given its ``length`` and ``doc_id``."""
    num_pools = max(1, math.ceil(pieces.count() / config.pool_size))
    ranked_pieces = number_rows(
        pieces, [F.desc("length"), "doc_id", "piece_id"], "rank", store=store
    )
    row_index = F.col("rank") - 1
    pooled_pieces = ranked_pieces.withColumns(
        {"pool": row_index % num_pools, "slot": F.floor(row_index / num_pools)}
    )
    lengths = F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False)
    packings = (
        pooled_pieces.groupBy("pool")
        .agg(lengths.alias("lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
    )
    for epoch in range(config.epochs):
        # Islands are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them.
        islands = packings.repartition(
            get_shuffle_partitions(pieces), "pool", "island"
        ).groupBy("pool", "island")
        packings = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _PACKING_SCHEMA
        )

    best_packings = packings.groupBy("pool").agg(
        F.min(F.struct("n_bins", "spread", "bins"))["bins"].alias("bins")
    )
    sequence_window = Window.partitionBy("pool", "bin").orderBy("slot")
    return pooled_pieces.join(
        best_packings.select("pool", F.posexplode("bins").alias("slot", "bin")),
        ["pool", "slot"],
    ).select(
        "piece_id",
        F.first("piece_id").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, token_ids, token_counts in encoder(batch["text"]):
            piece_counts = -(-token_counts.astype(np.int64) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            end_offsets = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(end_offsets, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": packed(
                        np.append(0, np.cumsum(lengths)) * ID_BYTES, token_ids
                    ),
                }
            )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(group: pa.Table) -> pa.Table:
        """Run one epoch and return the island's population, plus a copy of its best packing for the next island."""
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        if epoch:
            population = [
                island.packing(bins.values.to_numpy()) for bins in group["bins"]
            ]
        else:
            population = island.founders(config.population)
        population = island.evolve(population, config.children)[: config.population]
        assignments = [(island_id, packing) for packing in population] + [
            ((island_id + 1) % config.islands, population[0])
        ]
        return pa.table(
            {
                "pool": [pool_id] * len(assignments),
                "island": pa.array(
                    [target_island for target_island, _ in assignments], pa.int32()
                ),
                "lengths": [lengths] * len(assignments),
                "bins": [packing.bins for _, packing in assignments],
                "n_bins": [packing.cost[0] for _, packing in assignments],
                "spread": [packing.cost[1] for _, packing in assignments],
            }
        )

    return evolve_island


class Packing:
    """A candidate solution: the bin assigned to each piece and the load of each bin."""

    def __init__(self, bins: np.ndarray, loads: np.ndarray) -> None:
        self.bins, self.loads = bins, loads
        # Break ties on bin count by preferring free space concentrated in few bins, which is closer to eliminating one.
        self.cost = len(loads), -int(loads @ loads)


class Island:
    """Evolves a population of packings. Piece ``lengths`` must be sorted in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            math.ceil(lengths.sum() / capacity),
            np.count_nonzero(2 * lengths > capacity),
        )

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(bins, np.bincount(bins, self.lengths).astype(np.int64))

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing, then best fit on increasingly perturbed orderings."""
        noise_factors = [
            self.random.normal(1, 0.02 * i, len(self.lengths))
            for i in range(population_size)
        ]
        orders = [
            np.argsort(-self.lengths * noise, kind="stable") for noise in noise_factors
        ]
        return [
            self._best_fit(np.full(len(self.lengths), _UNASSIGNED_BIN), order)
            for order in orders
        ]

    def evolve(self, population: list[Packing], num_children: int) -> list[Packing]:
        """Evolve the population and return it best first. Each child replaces its fitter parent unless it is worse."""
        population = sorted(
            population, key=lambda packing: (packing.cost, packing.bins.tobytes())
        )
        for _ in range(num_children):
            if len(population[0].loads) == self.fewest_bins:
                break
            parent_index, donor_index = sorted(
                self.random.choice(len(population), 2, replace=False)
            )
            child = self.cross(population[parent_index], population[donor_index])
            if child.cost <= population[parent_index].cost:
                population[parent_index] = child
                population.sort(key=attrgetter("cost"))
        return population

    def cross(self, parent: Packing, donor: Packing) -> Packing:
        """Return ``parent`` with a few ``donor`` bins injected, favouring those that improve its worst-packed pieces."""
        parent_load = parent.loads[parent.bins]
        donor_load = donor.loads[donor.bins]
        is_well_filled = donor_load >= np.median(donor.loads)
        injected_bins = donor.bins[
            self._draw(np.maximum(donor_load - parent_load, 0) * is_well_filled, 4)
        ]
        is_injected = np.isin(donor.bins, injected_bins)
        # Mutation: empty a few underfilled bins in addition to those that hold duplicates.
        emptied_bins = np.append(
            parent.bins[is_injected], self._draw(self.capacity - parent.loads, 12)
        )
        bins = np.where(
            np.isin(parent.bins, emptied_bins), _UNASSIGNED_BIN, parent.bins
        )
        bins[is_injected] = len(parent.loads) + donor.bins[is_injected]
        return self._best_fit(bins, np.flatnonzero(bins == _UNASSIGNED_BIN))

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Sample up to ``max_samples`` indices with replacement, with probability proportional to ``weights``."""
        cumulative_weights = np.cumsum(weights)
        num_samples = (
            self.random.integers(1, max_samples + 1) if cumulative_weights[-1] else 0
        )
        return np.searchsorted(
            cumulative_weights,
            self.random.random(num_samples) * cumulative_weights[-1],
            side="right",
        )

    def _best_fit(self, bins: np.ndarray, unassigned: np.ndarray) -> Packing:
        """Place each ``unassigned`` piece, in order, in the fullest bin it fits, opening a new bin if needed."""
        is_assigned = bins != _UNASSIGNED_BIN
        loads = np.bincount(
            bins[is_assigned], self.lengths[is_assigned], minlength=1
        ).astype(np.int64)
        bins = (np.cumsum(loads > 0, dtype=np.int32) - 1)[bins]
        free_space_by_bin = self.capacity - loads[loads > 0]
        open_bin_ids = np.flatnonzero(free_space_by_bin)
        open_bins = sorted(
            zip(free_space_by_bin[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        num_bins = len(free_space_by_bin)
        for piece, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist()
        ):
            index = bisect_left(open_bins, (length, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            bins[piece] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return self.packing(bins)
