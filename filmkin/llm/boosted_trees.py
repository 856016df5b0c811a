"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 0.5
    feature_share: float = 0.5
    seed: int = 0


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, traversing all trees one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(feature_matrix))[:, None]
        nodes = np.zeros((len(feature_matrix), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            goes_right = (
                feature_matrix[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit trees by Newton boosting on logistic loss. With no rows, the model always predicts 0.5."""
    n_splits = 2**params.depth - 1
    model = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_splits), np.int64),
        thresholds=np.full((params.trees, n_splits), np.inf),
        leaves=np.zeros((params.trees, n_splits + 1)),
    )
    if not len(labels):
        return model
    edges = np.array([_bin_edges(column, params.bins) for column in feature_matrix.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, feature_matrix.T)
        ]
    )
    rng = np.random.default_rng(params.seed)
    n_sampled_features = max(1, round(params.feature_share * len(binned)))
    margins = np.full(len(labels), model.bias)
    rows = np.arange(len(labels))

    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        sampled_features = rng.permutation(len(binned))[:n_sampled_features]
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            bin_indices = (
                nodes * params.bins + binned[feature] for feature in sampled_features
            )
            histograms = [
                _build_histograms(indices, gradients, hessians, n_nodes, params)
                for indices in bin_indices
            ]
            best_features, split_bins = _find_best_splits(
                np.stack(histograms, axis=2), params
            )
            features[level] = sampled_features[best_features]
            thresholds[level] = edges[sampled_features[best_features], split_bins]
            nodes = 2 * nodes + (
                binned[features[level][nodes], rows] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, len(leaves))
            for weights in (gradients, hessians)
        )
        leaves[:] = -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        margins += leaves[nodes]
    return model


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value; the last is inf."""
    values = np.append(np.unique(column), np.inf).astype(np.float64)
    quantiles = np.quantile(
        column, np.arange(1, n_bins + 1) / n_bins, method="inverted_cdf"
    )
    indices = np.searchsorted(values, quantiles)
    return (values[indices] + values[indices + 1]) / 2


def _build_histograms(
    bin_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    params: BoostingParams,
) -> np.ndarray:
    """Return the gradient sum, Hessian sum and row count per node and bin for one feature."""
    sums = [
        np.bincount(bin_indices, weights, n_nodes * params.bins)
        for weights in (gradients, hessians, None)
    ]
    return np.reshape(sums, (3, n_nodes, params.bins))


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and the highest bin that goes to its left child.

    If no split exceeds `min_gain`, the final bin is returned, so every row goes left.
    """
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        grad_sum**2 / (hess_sum + params.ridge)
        for grad_sum, hess_sum, _ in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        left.shape[1], -1
    )
    best_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return best_features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
