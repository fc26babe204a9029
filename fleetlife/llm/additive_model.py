"""A generalised additive model with pairwise interactions (GA2M; Lou et al., 2012 and 2013).

A row's log-odds are an intercept plus one lookup table entry per term, where a term is a binned
feature or feature pair. Tables are trained by cyclic boosting: each term in turn fits a shallow
tree to the current residuals and adds its leaf values, scaled by the learning rate, to its table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from fleetlife.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Binning and boosting hyperparameters."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 10
    cycles: int = 60
    pair_cycles: int = 30
    depth: int = 2
    learning_rate: float = 0.1
    leaf_penalty: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: Sequence[int], edges_by_feature: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with a zero-initialised table."""
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            tuple(features),
            edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        axes = zip(self.edges, self.features, strict=True)
        bin_indices = [
            np.searchsorted(edges, samples[:, feature]) for edges, feature in axes
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables, each centred to zero mean over the training data."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With a single class or no samples, the model predicts the smoothed positive rate.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())

    logits = np.full(len(samples), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(values, n) for values in samples.T]
        for n in (settings.bins, settings.pair_bins)
    )
    main_effects = [
        Term.blank([feature], main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, samples, labels, logits, settings.cycles, settings)
    interactions = [
        Term.blank(pair, pair_edges)
        for pair in _select_interaction_pairs(
            samples, labels, logits, pair_edges, settings
        )
    ]
    _boost(interactions, samples, labels, logits, settings.pair_cycles, settings)

    for term in (*main_effects, *interactions):
        mean_contribution = term.table.ravel()[term.cells(samples)].mean()
        term.table[...] -= mean_contribution
        intercept += mean_contribution
    return AdditiveModel(float(intercept), (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values).astype(float)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    settings: BoostingSettings,
) -> None:
    """Run cyclic boosting, updating the term tables and `logits` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term, strict=True):
            histogram = _build_histogram(
                cells, term.table.shape, _residuals_and_hessians(labels, logits)
            )
            step = settings.learning_rate * _fit_tree(histogram, settings)
            term.table[...] += step
            logits += step.ravel()[cells]


def _select_interaction_pairs(
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    edges: list[np.ndarray],
    settings: BoostingSettings,
) -> list[tuple[int, int]]:
    """Return the feature pairs for which a single tree reduces the remaining loss most."""
    gradient_stats = _residuals_and_hessians(labels, logits)
    bin_indices = [
        np.searchsorted(axis_edges, values)
        for axis_edges, values in zip(edges, samples.T, strict=True)
    ]

    def compute_gain(pair: tuple[int, int]) -> float:
        first, second = pair
        shape = (len(edges[first]) + 1, len(edges[second]) + 1)
        histogram = _build_histogram(
            bin_indices[first] * shape[1] + bin_indices[second], shape, gradient_stats
        )
        return (histogram[0] * _fit_tree(histogram, settings)).sum()

    nonconstant_features = [
        feature for feature, axis_edges in enumerate(edges) if len(axis_edges)
    ]
    return sorted(
        combinations(nonconstant_features, 2), key=compute_gain, reverse=True
    )[: settings.pairs]


def _residuals_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's residual and log-loss Hessian."""
    probabilities = sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cells: np.ndarray, shape: tuple[int, ...], gradient_stats: Sequence[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, int(np.prod(shape))).reshape(shape)
            for weights in gradient_stats
        ]
    )


def _fit_tree(histogram: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Fit a shallow tree to a gradient histogram and return each cell's leaf value (a Newton step)."""
    if histogram.ndim == 2:
        return _fit_interval_tree(histogram, settings.depth, settings.leaf_penalty)
    trees = (
        _fit_quadrant_tree(histogram, settings.leaf_penalty),
        _fit_quadrant_tree(histogram.swapaxes(1, 2), settings.leaf_penalty).T,
    )
    return max(trees, key=lambda leaf_values: (histogram[0] * leaf_values).sum())


def _fit_interval_tree(
    histogram: np.ndarray, depth: int, l2_penalty: float
) -> np.ndarray:
    """Fit a tree on a single feature using greedy splits."""
    gains = _split_gains(histogram, l2_penalty)
    split_index = gains.argmax() + 1
    if not depth or gains[split_index - 1] <= gains[-1]:
        residual, hessian = histogram.sum(axis=1)
        return np.full(len(gains), residual / (hessian + l2_penalty))
    children = np.split(histogram, [split_index], axis=1)
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1, l2_penalty) for child in children]
    )


def _fit_quadrant_tree(histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit a tree that splits on the first feature, then splits each child on the second.

    The three splits are chosen jointly because in a pure interaction the first has no gain on its own.
    """
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    split_bin = (
        _split_gains(left, l2_penalty).max(axis=1)
        + _split_gains(right, l2_penalty).max(axis=1)
    ).argmax()
    subtrees = [
        _fit_interval_tree(child[:, split_bin], 1, l2_penalty)
        for child in (left, right)
    ]
    return np.where(np.arange(histogram.shape[1])[:, None] <= split_bin, *subtrees)


def _split_gains(histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the gain from splitting after each bin of the last axis. The final entry means no split."""
    left = histogram.cumsum(axis=-1)
    return sum(
        residual**2 / (hessian + l2_penalty)
        for residual, hessian in (left, left[..., -1:] - left)
    )
