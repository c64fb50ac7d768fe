"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 2
    ridge: float = 1.0


class Forest(NamedTuple):
    """Node arrays for all trees. A node's right child is at `left + 1`, and a leaf's `left` points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees together one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return _logistic(self.value[nodes].sum(axis=1))


class _TreeNode(NamedTuple):
    """A node's training row indices, its leaf value, and the bounds inherited from monotonic constraints."""

    rows: np.ndarray
    value: float
    low: float
    high: float
    depth: int


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> Forest:
    """Fit a forest by minimising the logistic loss with histogram-based Newton boosting.

    The probability is non-decreasing in features with constraint 1, and non-increasing in those with constraint -1.
    If the labels do not include both classes, return an empty forest that always predicts 0.5.
    """
    if len(np.unique(labels)) < 2:
        return Forest(*[np.zeros(0, np.int64)] * 5, depth=0)
    bin_edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins = np.zeros(len(labels))
    roots = []
    nodes = []
    for _ in range(config.trees):
        predicted = _logistic(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        roots.append(len(nodes))
        root_value = residuals.sum() / (hessians.sum() + config.ridge)
        queue = deque(
            [_TreeNode(np.arange(len(labels)), root_value, -np.inf, np.inf, 0)]
        )
        while queue:
            node = queue.popleft()
            if split := _find_best_split(
                node, binned, residuals, hessians, np.array(constraints), config
            ):
                feature, split_bin, children = split
                nodes.append(
                    (
                        feature,
                        bin_edges[feature][split_bin],
                        len(nodes) + len(queue) + 1,
                        0.0,
                    )
                )
                queue += children
            else:
                nodes.append((0, np.inf, len(nodes), config.learning_rate * node.value))
                margins[node.rows] += config.learning_rate * node.value
    return Forest(np.array(roots), *map(np.array, zip(*nodes)), config.depth)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    quantile_indices = np.searchsorted(
        midpoints,
        np.quantile(values, np.linspace(0, 1, num_bins * 3 // 4, endpoint=False)),
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4 - 1]
    edge_indices = np.union1d(quantile_indices, gap_indices)
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _find_best_split(
    node: _TreeNode,
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> tuple[int, int, list[_TreeNode]] | None:
    if node.depth == config.depth:
        return None
    rows, num_features = node.rows, binned.shape[1]
    flat_bins = (binned[rows] + config.bins * np.arange(num_features)).ravel()

    def sum_left_right(weights: np.ndarray) -> np.ndarray:
        left_sums = (
            np.bincount(
                flat_bins, weights.repeat(num_features), num_features * config.bins
            )
            .reshape(num_features, -1)
            .cumsum(axis=1)
        )
        return np.stack([left_sums, left_sums[:, -1:] - left_sums])

    residual_sums = sum_left_right(residuals[rows])
    hessian_sums = sum_left_right(hessians[rows]) + config.ridge
    values = np.clip(residual_sums / hessian_sums, node.low, node.high)
    parent_gain = node.value * (
        2 * residuals[rows].sum() - node.value * (hessians[rows].sum() + config.ridge)
    )
    gains = (values * (2 * residual_sums - values * hessian_sums)).sum(
        axis=0
    ) - parent_gain
    gains[sum_left_right(np.ones(len(rows))).min(axis=0) < config.min_leaf_rows] = 0
    gains[constraints[:, None] * (values[1] - values[0]) < 0] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] < 1e-6:
        return None

    # To preserve monotonicity, no leaf on the low side of a constrained split may exceed any leaf on the high side.
    midpoint = values[:, feature, split_bin].mean()
    goes_right = binned[rows, feature] > split_bin
    lower = (node.low, midpoint)
    upper = (midpoint, node.high)
    inherited = (node.low, node.high)
    bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
        constraints[feature]
    ]
    children = [
        _TreeNode(
            rows[goes_right == side],
            values[side, feature, split_bin],
            *bounds[side],
            node.depth + 1,
        )
        for side in (0, 1)
    ]
    return feature, split_bin, children


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
