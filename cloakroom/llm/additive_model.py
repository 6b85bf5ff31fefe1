"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair. Each table is
the sum of many shallow trees, boosted round-robin with a low learning rate so that no feature absorbs another's effect
(Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    cycles: int = 60
    pairs: int = 4
    pair_bins: int = 16
    pair_cycles: int = 20
    depth: int = 2
    step: float = 0.05
    ridge: float = 1.0


@dataclass
class Term:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros([len(edges) + 1 for edges in self.edges])

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the intercept plus all term contributions for each row of feature ``values``."""
        return sum(
            (term.table.flat[term.cells(values)] for term in self.terms),
            np.full(len(values), self.intercept),
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(values))

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit to 0/1 ``labels``. If either class is missing, the model predicts the smoothed positive rate."""
        positive_count = int(labels.sum())
        model = cls(
            math.log((positive_count + 1) / (len(labels) - positive_count + 1)), []
        )
        if not 0 < positive_count < len(labels):
            return model
        main_effects = [
            Term((feature,), [_compute_bin_edges(column, config.bins)])
            for feature, column in enumerate(values.T)
        ]
        model._boost(main_effects, values, labels, config.cycles, config)

        coarse_edges = [
            _compute_bin_edges(column, config.pair_bins) for column in values.T
        ]
        interactions = [
            Term(pair, [coarse_edges[feature] for feature in pair])
            for pair in combinations(range(len(coarse_edges)), 2)
        ]
        probs = model.probabilities(values)
        interactions.sort(
            key=lambda term: -_fit_interaction_tree(
                _gradient_hessian_sums(term, term.cells(values), probs, labels),
                config.ridge,
            )[1]
        )
        model._boost(
            interactions[: config.pairs], values, labels, config.pair_cycles, config
        )
        return model

    def _boost(
        self,
        terms: Sequence[Term],
        values: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        config: BoostingConfig,
    ) -> None:
        log_odds = self.log_odds(values)
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term):
                sums = _gradient_hessian_sums(term, cells, _sigmoid(log_odds), labels)
                is_pair = len(term.features) == 2
                leaf_values = (
                    _fit_interaction_tree(sums, config.ridge)[0]
                    if is_pair
                    else _fit_tree(sums, config.depth, config.ridge)
                )
                term.table += config.step * leaf_values
                log_odds += config.step * leaf_values.ravel()[cells]
        self.terms += terms


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges between distinct values, half at quantiles and half in the widest gaps."""
    distinct = np.unique(column)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(column, np.linspace(0, 1, bins // 2), method="lower")
    )
    edge_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[: bins // 2]
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _gradient_hessian_sums(
    term: Term, cells: np.ndarray, probs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian per cell of a term's table, stacked on the last axis."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + ridge)


def _newton_step(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + ridge)


def _fit_tree(sums: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Fit a greedy tree of the given depth on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=0)
    left_sums = sums.cumsum(axis=0)[:-1]
    if not (depth and len(left_sums)):
        return np.full(len(sums), _newton_step(total, ridge))
    split = np.argmax(_gain(left_sums, ridge) + _gain(total - left_sums, ridge)) + 1
    return np.concatenate(
        [
            _fit_tree(child_sums, depth - 1, ridge)
            for child_sums in (sums[:split], sums[split:])
        ]
    )


def _fit_interaction_tree(sums: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features and return its per-cell leaf values and gain.

    The splits are chosen jointly, since a pure interaction yields no gain from either split alone.
    """
    cumulative = sums.cumsum(axis=0).cumsum(axis=1)
    row_cumulative = cumulative[:, -1:]
    column_cumulative = cumulative[-1:]
    total = cumulative[-1, -1]
    quadrants = np.array(
        [
            [cumulative, row_cumulative - cumulative],
            [
                column_cumulative - cumulative,
                total - row_cumulative - column_cumulative + cumulative,
            ],
        ]
    )
    gains = _gain(quadrants, ridge).sum(axis=(0, 1))
    row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        _newton_step(
            quadrants[
                1 * (rows > row_split),
                1 * (columns > column_split),
                row_split,
                column_split,
            ],
            ridge,
        ),
        gains.max(),
    )
