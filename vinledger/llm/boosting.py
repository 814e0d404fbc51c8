"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in heap layout: node n has children 2n + 1 and 2n + 2, and a
node with no positive-gain split sends all rows left. This vectorizes prediction across all rows
and trees, with one array lookup per level.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `smoothing` is the L2 penalty on leaf values."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    smoothing: float = 1.0
    min_leaf_rows: int = 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble with one array row per tree.

    `feature` and `threshold` define the internal node splits; `value` holds the leaf values.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of `features`."""
        tree_indices = np.arange(len(self.feature))
        num_internal_nodes = self.feature.shape[1]
        nodes = np.zeros((len(features), len(tree_indices)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.threshold[tree_indices, nodes])
            )
        return _sigmoid(
            self.bias + self.value[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values and padded with infinity."""
    edges, (distinct, counts) = np.full(num_bins, np.inf), np.unique(
        values, return_counts=True
    )
    bin_ends = np.unique(
        np.cumsum(counts).searchsorted(np.arange(1, num_bins) * len(values) / num_bins)
    )
    bin_ends = bin_ends[bin_ends < len(distinct) - 1]
    edges[: len(bin_ends)] = (distinct[bin_ends] + distinct[bin_ends + 1]) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: tuple,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-side bin of each node's highest-gain split."""
    num_bins = params.bins
    hist_indices = [nodes * num_bins + column for column in binned]

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(idx, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for idx in hist_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.smoothing)

    gradients, hessians, row_counts = map(compute_split_sums, (*grad_hess, None))
    gain = sum(map(score_leaf, gradients, hessians)) - score_leaf(
        sum(gradients), sum(hessians)
    )
    gain = np.where(np.minimum(*row_counts) >= params.min_leaf_rows, gain, 0).reshape(
        num_nodes, -1
    )
    return np.divmod(
        np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), num_bins - 1), num_bins
    )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble to 0/1 `labels` by minimizing log loss. With no rows, it predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in features.T])
    binned = np.stack(
        [
            upper_edges.searchsorted(column)
            for upper_edges, column in zip(edges, features.T)
        ]
    )
    num_leaves = 1 << params.depth
    row_indices = np.arange(len(features))
    ensemble = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((params.trees, num_leaves - 1), np.int64),
        threshold=np.zeros((params.trees, num_leaves - 1)),
        value=np.zeros((params.trees, num_leaves)),
    )

    margins = np.full(len(features), ensemble.bias)
    for tree in range(params.trees):
        probabilities, nodes = _sigmoid(margins), np.zeros(len(features), np.int64)
        grad_hess = probabilities - labels, probabilities * (1 - probabilities)
        for num_nodes in (1 << depth for depth in range(params.depth)):
            split_feature, split_bin = _find_best_splits(
                binned, nodes, num_nodes, grad_hess, params
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            ensemble.feature[tree, level] = split_feature
            ensemble.threshold[tree, level] = edges[split_feature, split_bin]
            nodes = 2 * nodes + (
                binned[split_feature[nodes], row_indices] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, num_leaves) for weights in grad_hess
        )
        ensemble.value[tree] = (
            -params.learning_rate * gradient / (hessian + params.smoothing)
        )
        margins += ensemble.value[tree, nodes]
    return ensemble
