"""Generalized additive model with pairwise interactions (GA2M) for binary classification.

Follows Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013.
Features are binned, then cyclic gradient boosting fits a shallow tree on each feature and adds it to that feature's
lookup table. The feature pairs that best explain the residuals get their own tables in the same way. A row's log-odds
are the intercept plus one entry per table, so every score decomposes into per-term contributions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Column indices of the features that index a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``smoothing`` is added to each leaf's Hessian sum to regularize leaves with few rows."""

    bins: int = 64
    cycles: int = 100
    interactions: int = 8
    interaction_cycles: int = 40
    learning_rate: float = 0.2
    smoothing: float = 2.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_features(values: np.ndarray, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, feature)
        for feature_edges, feature in zip(edges, values.T, strict=True)
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and log-odds ``tables`` per term, mean-centered on the training data."""

    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]
    intercept: float

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each term's log-odds contribution for each row, with one column per entry of ``tables``."""
        bins = _bin_features(values, self.edges)
        return np.column_stack(
            [
                table[tuple(bins[feature] for feature in term)]
                for term, table in self.tables.items()
            ]
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        return logistic(self.intercept + self.contributions(values).sum(axis=1))


def _compute_bin_edges(feature: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values: three quarters at quantiles, the rest in the widest gaps."""
    unique_values, counts = np.unique(feature, return_counts=True)
    gap_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > max_bins:
        quantiles = np.linspace(0, 1, max_bins - max_bins // 4, endpoint=False)[1:]
        quantile_indices = np.searchsorted(
            counts.cumsum(), quantiles * len(feature)
        ).clip(max=gap_indices[-1])
        gap_indices = np.union1d(
            quantile_indices,
            np.argsort(-np.diff(unique_values), kind="stable")[: max_bins // 4],
        )
    return (unique_values[gap_indices] + unique_values[gap_indices + 1]) / 2


def _find_best_splits(
    histogram: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left leaf's bin count and the gain of the best split along the last axis of each histogram.

    The first axis of ``histogram`` holds the residual and Hessian sums. A split after the last bin gives a single leaf.
    """
    left = histogram.cumsum(axis=-1)
    gains = sum(
        residual**2 / (hessian + smoothing)
        for residual, hessian in (left, left[..., -1:] - left)
    )
    return gains.argmax(axis=-1) + 1, gains.max(axis=-1)


def _fit_stump(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a decision stump and return the Newton step for each bin."""
    if not histogram.shape[1]:
        return np.empty(0)
    leaves = np.split(histogram, [_find_best_splits(histogram, smoothing)[0]], axis=1)
    return np.concatenate(
        [
            np.full(leaf.shape[1], leaf[0].sum() / (leaf[1].sum() + smoothing))
            for leaf in leaves
        ]
    )


def _fit_feature_tree(histogram: np.ndarray, smoothing: float) -> np.ndarray:
    """Fit a depth-two tree on one feature and return the Newton step for each bin."""
    children = np.split(histogram, [_find_best_splits(histogram, smoothing)[0]], axis=1)
    return np.concatenate([_fit_stump(child, smoothing) for child in children])


def _fit_pair_tree(histogram: np.ndarray, smoothing: float) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then each child on the other."""

    def split_rows_first(histogram: np.ndarray) -> tuple[float, np.ndarray]:
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = (
            _find_best_splits(left, smoothing)[1]
            + _find_best_splits(right, smoothing)[1]
        )
        split = gains.argmax()
        is_left = np.arange(len(gains))[:, None] <= split
        return gains[split], np.where(
            is_left,
            _fit_stump(left[:, split], smoothing),
            _fit_stump(right[:, split], smoothing),
        )

    (row_gain, row_steps), (col_gain, col_steps) = split_rows_first(
        histogram
    ), split_rows_first(histogram.transpose(0, 2, 1))
    return (row_gain, row_steps) if row_gain >= col_gain else (col_gain, col_steps.T)


class _TrainingState:
    """Binned training examples and their current predicted log-odds."""

    def __init__(
        self, values: np.ndarray, labels: np.ndarray, boosting: BoostingParams
    ):
        self.labels, self.boosting = labels, boosting
        self.edges = [
            _compute_bin_edges(feature, boosting.bins) for feature in values.T
        ]
        self.bins = _bin_features(values, self.edges)
        self.intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        self.log_odds = np.full(len(labels), self.intercept)

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self.edges[feature]) + 1 for feature in term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self.bins[feature] for feature in term], self._shape(term)
        )

    def _sums(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        probs = logistic(self.log_odds)
        shape = self._shape(term)
        gradient_stats = (self.labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(cell_indices, stat, np.prod(shape)).reshape(shape)
                for stat in gradient_stats
            ]
        )

    def strongest_pairs(self) -> list[Term]:
        """Return the feature pairs with the highest single-tree gain."""
        non_constant_features = [
            feature for feature, edges in enumerate(self.edges) if len(edges)
        ]
        gains = {
            pair: _fit_pair_tree(
                self._sums(pair, self._cells(pair)), self.boosting.smoothing
            )[0]
            for pair in combinations(non_constant_features, 2)
        }
        return sorted(gains, key=gains.get, reverse=True)[: self.boosting.interactions]

    def boost(self, terms: Sequence[Term], cycles: int) -> dict[Term, np.ndarray]:
        """Fit a lookup table for each term, one tree per cycle, then center the tables and update the intercept."""
        cell_indices = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for term in list(terms) * cycles:
            histogram = self._sums(term, cell_indices[term])
            smoothing = self.boosting.smoothing
            tree = (
                _fit_feature_tree(histogram, smoothing)
                if len(term) == 1
                else _fit_pair_tree(histogram, smoothing)[1]
            )
            steps = self.boosting.learning_rate * tree
            tables[term] += steps
            self.log_odds += steps.take(cell_indices[term])
        means = {
            term: table.take(cell_indices[term]).sum() / max(len(self.labels), 1)
            for term, table in tables.items()
        }
        self.intercept += float(sum(means.values()))
        return {term: table - means[term] for term, table in tables.items()}


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, boosting: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to finite feature values and binary labels. With no training rows, it always predicts 0.5."""
    state = _TrainingState(values, labels, boosting)
    tables = state.boost(
        [(feature,) for feature in range(values.shape[1])], boosting.cycles
    )
    tables |= state.boost(state.strongest_pairs(), boosting.interaction_cycles)
    return AdditiveModel(state.edges, tables, state.intercept)
