"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from millrace.operators.fitted import FittedArtifact


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2: float = 5.0
    least_gain: float = 1.0


@dataclass(frozen=True)
class FlatTrees(FittedArtifact):
    """An ensemble of complete, equal-depth binary trees whose leaf values sum to log-odds.

    Each array holds one tree per row. Node ``i`` routes to ``2i + 2`` if its feature exceeds its
    threshold, and to ``2i + 1`` otherwise. Nodes that were not split route every sample left.
    """

    base: float
    features: list[list[int]]
    thresholds: list[list[float]]
    leaves: list[list[float]]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Minimise the logistic loss on 0/1 labels. With no samples, the model always predicts 0.5."""
        positive_rate = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(positive_rate / (1 - positive_rate))), [], [], [])
        if not len(labels):
            return model
        edges = _compute_bin_edges(samples, params.bins)
        binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        margins = np.full(len(labels), model.base)
        for _ in range(params.trees):
            probs = _logistic(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            features, split_bins, leaf_indices = _grow_tree(
                binned, gradients, hessians, params
            )
            leaf_count = 2**params.depth
            sums = [
                np.bincount(leaf_indices, weights, leaf_count)
                for weights in (gradients, hessians)
            ]
            leaves = -params.learning_rate * sums[0] / (sums[1] + params.l2)
            margins += leaves[leaf_indices]
            model.features.append(features.tolist())
            model.thresholds.append(edges[features, split_bins].tolist())
            model.leaves.append(leaves.tolist())
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, using a vectorised level-wise traversal."""
        if not self.leaves:
            return _logistic(np.full(len(samples), self.base))
        features, thresholds, leaves = map(
            np.array, (self.features, self.thresholds, self.leaves)
        )
        tree_indices = np.arange(len(leaves))
        internal_node_count = features.shape[1]
        node_indices = np.zeros((len(samples), len(tree_indices)), np.intp)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(
                samples, features[tree_indices, node_indices], axis=1
            )
            node_indices = (
                2 * node_indices + 1 + (values > thresholds[tree_indices, node_indices])
            )
        return _logistic(
            self.base
            + leaves[tree_indices, node_indices - internal_node_count].sum(axis=1)
        )


def _compute_bin_edges(samples: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges per feature, midway between each quantile and the next larger value."""
    edges = np.full((samples.shape[1], bins), float(np.finfo(np.float32).max))
    for feature_edges, values in zip(edges, np.sort(samples.T.astype(float))):
        quantiles = values[(len(values) - 1) * np.arange(1, bins) // bins]
        next_indices = np.minimum(
            np.searchsorted(values, quantiles, side="right"), len(values) - 1
        )
        feature_edges[:-1] = (quantiles + values[next_indices]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Return each node's split feature and split bin (the last bin routed left), and each sample's
    leaf index.
    """
    sample_indices = np.arange(binned.shape[1])
    bins = params.bins
    node_indices = np.zeros_like(sample_indices)
    features = []
    split_bins = []
    for level in range(params.depth):
        hist_indices = node_indices * bins + binned
        gradient_hist, hessian_hist = (
            np.stack(
                [
                    np.bincount(row, weights, bins << level).reshape(-1, bins)
                    for row in hist_indices
                ],
                1,
            )
            for weights in (gradients, hessians)
        )
        gains = _compute_split_gains(
            gradient_hist.cumsum(axis=2), hessian_hist.cumsum(axis=2), params.l2
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), bins)
        split_bin[gains.max(axis=1) < params.least_gain] = bins - 1
        node_indices = 2 * node_indices + (
            binned[feature[node_indices], sample_indices] > split_bin[node_indices]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_indices


def _compute_split_gains(
    left_gradient: np.ndarray, left_hessian: np.ndarray, l2: float
) -> np.ndarray:
    """Return the gain of every split per node, from cumulative sums indexed by (node, feature, bin)."""
    total_gradient = left_gradient[..., -1:]
    total_hessian = left_hessian[..., -1:]
    left_score = left_gradient**2 / (left_hessian + l2)
    right_score = (total_gradient - left_gradient) ** 2 / (
        total_hessian - left_hessian + l2
    )
    return (
        left_score + right_score - total_gradient**2 / (total_hessian + l2)
    ).reshape(len(left_gradient), -1)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
