"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2_penalty: float = 2.0
    min_leaf_hessian: float = 0.5
    min_gain: float = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored one per row in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A value above the threshold goes right. A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1. Traversal is level by level, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )

    def to_json(self) -> str:
        return json.dumps(
            [
                self.prior,
                self.features.tolist(),
                self.thresholds.tolist(),
                self.leaves.tolist(),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> TreeEnsemble:
        prior, *arrays = json.loads(text)
        return cls(prior, *map(np.array, arrays))


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    num_features = binned.shape[1]
    num_bins = params.bins
    hist_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * num_bins + binned
    ).ravel()
    left_g, left_h = (
        np.bincount(
            hist_indices,
            np.repeat(weights, num_features),
            num_nodes * num_features * num_bins,
        )
        .reshape(num_nodes, num_features, num_bins)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    total_g = left_g[..., -1:]
    total_h = left_h[..., -1:]

    def score_leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g**2 / (h + params.l2_penalty)

    gains = (
        score_leaf(left_g, left_h)
        + score_leaf(total_g - left_g, total_h - left_h)
        - score_leaf(total_g, total_h)
    )
    gains = np.where(
        np.minimum(left_h, total_h - left_h) >= params.min_leaf_hessian, gains, 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, num_bins - 1
    )


def _bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges per feature. Half are quantiles and half uniform, so gaps between clusters get an edge."""
    if len(samples) == 0:
        return np.full((samples.shape[1], num_bins), np.inf)
    quantiles = np.quantile(samples, np.linspace(0, 1, num_bins // 2 + 1)[1:-1], axis=0)
    uniform_edges = np.linspace(
        samples.min(axis=0),
        samples.max(axis=0),
        num_bins - len(quantiles) - 1,
        endpoint=False,
    )
    return np.sort(
        np.vstack([quantiles, uniform_edges, np.full(samples.shape[1], np.inf)]), axis=0
    ).T


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble by minimizing logistic loss with Newton steps. With no training samples, it predicts 0.5."""
    edges = _bin_edges(samples, params.bins)
    binned = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (params.trees, 2**params.depth - 1)
    model = TreeEnsemble(
        prior,
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros((params.trees, 2**params.depth)),
    )

    rows = np.arange(len(labels))
    margins = np.full(len(labels), prior)
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, num_nodes, gradient, hessian, params
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[rows, feature[node]] > split_bin[node])
        g, h = (
            np.bincount(node, weights, 2**params.depth)
            for weights in (gradient, hessian)
        )
        model.leaves[tree] = -params.learning_rate * g / (h + params.l2_penalty)
        margins += model.leaves[tree, node]
    return model
