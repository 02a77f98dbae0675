"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

The logit is a sum of table lookups: one table per feature, indexed by bin, and one per selected feature pair.
Each tree is fitted to a single term, so its leaf values can be added directly to that term's table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from scoregap.llm.batches import sigmoid

# L2 regularisation added to each leaf's Hessian sum. Shrinks leaves with few samples towards zero.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 120
    pair_cycles: int = 40
    depth: int = 2
    learning_rate: float = 0.08


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges of each feature."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index in the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, axis])
            for axis, edges in zip(self.features, self.cuts, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier made up of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.take(term.cells(samples)) for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place edges midway between adjacent values: at quantiles and in the widest gaps, which often separate classes."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    edge_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to per-bin sums of residuals (negative gradients) and Hessians. Return each bin's leaf value."""
    cum_resid = np.cumsum(residuals)
    cum_hess = np.cumsum(hessians)
    gains = cum_resid**2 / (cum_hess + _L2_PENALTY) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    if not depth or gains.max() <= gains[-1]:
        return np.full(len(residuals), cum_resid[-1] / (cum_hess[-1] + _L2_PENALTY))
    children = zip(
        *(np.split(sums, [gains.argmax() + 1]) for sums in (residuals, hessians)),
        strict=True
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Like `_fit_tree`, with one split on each of two axes, chosen jointly because each may have no gain alone."""

    def compute_quadrant_sums(grid: np.ndarray) -> np.ndarray:
        prefix = grid.cumsum(0).cumsum(1)
        return np.stack(
            [
                prefix,
                prefix[:, -1:] - prefix,
                prefix[-1:] - prefix,
                prefix[-1, -1] - prefix[:, -1:] - prefix[-1:] + prefix,
            ]
        )

    leaves = compute_quadrant_sums(residuals) / (
        compute_quadrant_sums(hessians) + _L2_PENALTY
    )
    split_row, split_column = np.unravel_index(
        (leaves * compute_quadrant_sums(residuals)).sum(0).argmax(), residuals.shape
    )
    rows, columns = np.indices(residuals.shape)
    return leaves[
        2 * (rows > split_row) + (columns > split_column), split_row, split_column
    ]


def _fit_boosting_step(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Fit a tree for one term to the current residuals. Return its leaf values and gain (estimated loss reduction)."""
    probabilities = sigmoid(logits)
    residuals, hessians = (
        np.bincount(cells, derivative, term.table.size).reshape(term.table.shape)
        for derivative in (labels - probabilities, probabilities * (1 - probabilities))
    )
    leaves = (
        _fit_interaction_tree(residuals, hessians)
        if residuals.ndim == 2
        else _fit_tree(residuals, hessians, depth)
    )
    return leaves, float((leaves * residuals).sum())


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the interactions that best explain the residuals. With no samples, predict 0.5."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), intercept)

    def init_terms(features_per_term: int, num_bins: int) -> list[Term]:
        edges = [_compute_bin_edges(column, num_bins) for column in samples.T]
        return [
            Term(
                axes,
                tuple(edges[axis] for axis in axes),
                np.zeros([len(edges[axis]) + 1 for axis in axes]),
            )
            for axes in combinations(range(len(edges)), features_per_term)
        ]

    def boost(terms: list[Term], cycles: int) -> list[Term]:
        for term, cells in [(term, term.cells(samples)) for term in terms] * cycles:
            step = (
                config.learning_rate
                * _fit_boosting_step(term, cells, labels, logits, config.depth)[0]
            )
            term.table[...] += step
            logits[...] += step.take(cells)
        return terms

    main_effects = boost(init_terms(1, config.bins), config.cycles)
    interactions = init_terms(2, config.pair_bins)
    interactions.sort(
        key=lambda term: -_fit_boosting_step(
            term, term.cells(samples), labels, logits, config.depth
        )[1]
    )
    return AdditiveModel(
        intercept,
        main_effects + boost(interactions[: config.pairs], config.pair_cycles),
    )
