"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from typing import NamedTuple

import numpy as np

_BINS = 64


class Forest(NamedTuple):
    """Node arrays for all trees. A row goes to `left` if its `feature` is at most `threshold`, else to `left + 1`.

    A leaf has an infinite threshold and its `left` points to itself, so all rows traverse all trees in
    `depth` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. `ridge` is the L2 penalty on leaf values; `leaf_rows` is the minimum rows per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    leaf_rows: int = 2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    how: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a binary classifier to 0/1 labels using Newton steps on the logistic loss.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with constraint -1.
    With no training rows, the model predicts 0.5.
    """
    builder = _TreeBuilder(features, constraints, how)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(how.trees):
        probabilities = sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), how.depth, bias)


class _TreeBuilder:
    """Builds trees on binned features. Each node passes value bounds to its children to enforce monotonicity."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, how: BoostingParams
    ):
        self.cuts = [_compute_bin_edges(column) for column in features.T]
        self.bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.cuts, features.T)
            ]
        )
        self.directions = constraints
        self.how = how
        self.nodes = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append a tree's nodes and return its leaf value for each row."""
        values = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self.how.depth and self._best_split(
                rows, gradients[rows], hessians[rows], bounds
            )
            if not split:
                value = (
                    self.how.learning_rate
                    * self._leaf(gradients[rows].sum(), hessians[rows].sum(), bounds)[0]
                )
                self.nodes[node], values[rows] = (0, np.inf, node, value), value
                continue
            feature, split_bin, midpoint = split
            lower_range = (bounds[0], midpoint)
            upper_range = (midpoint, bounds[1])
            child_bounds = {
                1: (lower_range, upper_range),
                0: (bounds, bounds),
                -1: (upper_range, lower_range),
            }[self.directions[feature]]
            left = len(self.nodes)
            left_mask = self.bins[feature, rows] <= split_bin
            self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            stack += [
                (left, rows[left_mask], depth + 1, child_bounds[0]),
                (left + 1, rows[~left_mask], depth + 1, child_bounds[1]),
            ]
        return values

    def _leaf(self, gradient, hessian, bounds: tuple[float, float]):
        """Return the optimal leaf value within the bounds and its loss reduction."""
        value = np.clip(-gradient / (hessian + self.how.ridge), *bounds)
        return value, -(gradient * value + (hessian + self.how.ridge) * value**2 / 2)

    def _best_split(
        self, rows, gradients, hessians, bounds
    ) -> tuple[int, int, float] | None:
        bins = self.bins[:, rows]
        gradient, hessian, count = (
            np.array(
                [np.bincount(column, weights, 2 * _BINS) for column in bins]
            ).cumsum(axis=1)
            for weights in (gradients, hessians, None)
        )
        left, left_gain = self._leaf(gradient, hessian, bounds)
        right, right_gain = self._leaf(
            gradients.sum() - gradient, hessians.sum() - hessian, bounds
        )
        gain = (
            left_gain
            + right_gain
            - self._leaf(gradients.sum(), hessians.sum(), bounds)[1]
        )
        gain[np.minimum(count, len(rows) - count) < self.how.leaf_rows] = 0
        gain[self.directions[:, None] * (right - left) < 0] = 0
        feature = int(gain.max(axis=1).argmax())
        # Among equivalent splits, choose the middle one to leave the widest margin for unseen rows.
        best_bins = np.flatnonzero(gain[feature] == gain[feature].max())
        split_bin = best_bins[len(best_bins) // 2]
        return (
            (
                feature,
                split_bin,
                (left[feature, split_bin] + right[feature, split_bin]) / 2,
            )
            if gain[feature, split_bin] > 1e-6
            else None
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, plus evenly spaced ones so that some fall in the gaps between clusters."""
    if not len(column):
        return np.zeros(0)
    fractions = np.arange(1, _BINS) / _BINS
    return np.unique(
        np.concatenate(
            [np.quantile(column, fractions), column.min() + fractions * np.ptp(column)]
        )
    )
