"""Histogram-based gradient-boosted trees for binary classification on small integer features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from chaincrew.llm.calibration import sigmoid

# Features are clipped to [0, N_BINS - 1] so that each value maps directly to a histogram bin.
N_BINS = 32
LEARNING_RATE = 0.35
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class DecisionTree:
    """A complete binary tree stored by level. Each node compares one feature with a threshold."""

    columns: list[np.ndarray]
    bounds: list[np.ndarray]
    leaves: np.ndarray

    def values(self, bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(bins), np.int64)
        for split_features, thresholds in zip(self.columns, self.bounds):
            nodes = _route_to_children(bins, nodes, split_features, thresholds)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[DecisionTree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 50, depth: int = 5
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the current ensemble's log loss."""
        bins = _bin_features(features)
        trees = []
        log_odds = np.zeros(len(labels))
        for _ in range(n_trees):
            probs = sigmoid(log_odds)
            trees.append(_grow_tree(bins, labels - probs, probs * (1 - probs), depth))
            log_odds += trees[-1].values(bins)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features)
        return sum(tree.values(bins) for tree in self.trees)


def _bin_features(features: np.ndarray) -> np.ndarray:
    return np.clip(features, 0, N_BINS - 1).astype(np.uint8)


def _route_to_children(
    bins: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        bins[np.arange(len(bins)), split_features[nodes]] > thresholds[nodes]
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> DecisionTree:
    """Grow a tree level by level. A node with no positive-gain split sends all rows to one child."""
    nodes, split_features, thresholds = np.zeros(len(bins), np.int64), [], []
    for level in range(depth):
        residual_sum, hessian_sum = (
            _compute_cumulative_histograms(bins, nodes, 1 << level, values)
            for values in (residuals, hessians)
        )
        left_score = residual_sum**2 / (hessian_sum + L2_REGULARIZATION)
        right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + L2_REGULARIZATION
        )
        best_splits = (left_score + right_score).reshape(1 << level, -1).argmax(axis=1)
        split_features.append(best_splits // N_BINS)
        thresholds.append(best_splits % N_BINS)
        nodes = _route_to_children(bins, nodes, split_features[-1], thresholds[-1])
    residual_sum, hessian_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return DecisionTree(
        split_features,
        thresholds,
        LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION),
    )


def _compute_cumulative_histograms(
    bins: np.ndarray, nodes: np.ndarray, n_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over rows at or below each threshold, by node, feature and threshold."""
    node_offsets = nodes * N_BINS
    histograms = [
        np.bincount(node_offsets + column, values, n_nodes * N_BINS)
        for column in bins.T
    ]
    return np.reshape(histograms, (-1, n_nodes, N_BINS)).swapaxes(0, 1).cumsum(axis=2)
