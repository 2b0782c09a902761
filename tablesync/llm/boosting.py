"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

from tablesync.llm.classifiers import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    least_leaf_weight: float = 0.5
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold, so traversal is vectorized over all samples and trees, one level at a time.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        trees = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model predicts 0.5."""
    base_logit = float(
        np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
    )
    n_trees = params.trees if len(samples) else 0
    n_internal = 2**params.depth - 1
    forest = Forest(
        base_logit,
        features=np.zeros((n_trees, n_internal), np.int64),
        thresholds=np.zeros((n_trees, n_internal)),
        leaves=np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return forest

    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.int32
    )
    logits = np.full(len(samples), base_logit)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        feature_subset = rng.permutation(len(edges))[
            : math.ceil(len(edges) * params.feature_share)
        ]
        probs = sigmoid(logits)
        gradients, hessians = weights * (probs - labels), weights * probs * (1 - probs)
        features, bins, leaf_ids = _grow_tree(
            binned[feature_subset], gradients, hessians, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, x, n_internal + 1) for x in (gradients, hessians)
        )
        forest.features[tree] = feature_subset[features]
        forest.thresholds[tree] = edges[feature_subset[features], bins]
        forest.leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        logits += forest.leaves[tree, leaf_ids]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges halfway between a quantile and the next value; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    if len(distinct) <= n_bins:
        upper_indices = np.minimum(np.arange(n_bins), len(distinct) - 2)
    else:
        quantiles = np.quantile(
            values, np.arange(1, n_bins + 1) / n_bins, method="lower"
        )
        upper_indices = np.searchsorted(distinct, quantiles)
    return (distinct[upper_indices] + distinct[upper_indices + 1]) / 2


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-child bin, and each sample's leaf index."""
    nodes, features, bins = np.zeros(len(gradients), np.int64), [], []
    for level in range(params.depth):
        shape = (2**level, params.bins)
        left_grad, left_hess = (
            _cumulative_histograms(binned, nodes, x, shape)
            for x in (gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        scores = left_grad**2 / (left_hess + params.l2)
        scores += right_grad**2 / (right_hess + params.l2)
        is_valid_split = np.minimum(left_hess, right_hess) >= params.least_leaf_weight
        gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
            2**level, -1
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
        split_bin[gains.max(axis=1) <= 0] = params.bins - 1
        nodes = 2 * nodes + (
            binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
        features.append(feature)
        bins.append(split_bin)
    return np.concatenate(features), np.concatenate(bins), nodes


def _cumulative_histograms(
    binned: np.ndarray, nodes: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return cumulative histograms of ``values``, indexed by node, feature and bin."""
    node_offsets = nodes * shape[1]
    size = shape[0] * shape[1]
    histograms = [
        np.bincount(node_offsets + row, values, size).reshape(shape) for row in binned
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)
