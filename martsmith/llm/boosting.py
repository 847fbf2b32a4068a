"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth, one per row, with node n's children at 2n+1 and 2n+2.

    A sample goes right when its ``feature`` exceeds the ``threshold``. A node that does not split
    has an infinite threshold. ``leaf`` values and the ``prior`` sum to the log-odds of class 1.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        n_trees, n_internal_nodes = self.feature.shape
        sample, tree = np.ogrid[: len(samples), :n_trees]
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            go_right = (
                samples[sample, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(
            self.prior + self.leaf[tree, node - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Estimator that fits a :class:`Forest` using Newton boosting on the logistic loss."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    min_leaf_rows: int = 2

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 ``labels``. With no samples, the model always predicts 0.5."""
        n_positive = float(labels.sum())
        forest = Forest(
            prior=float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5))),
            feature=np.zeros((self.trees, 2**self.depth - 1), np.intp),
            threshold=np.full((self.trees, 2**self.depth - 1), np.inf),
            leaf=np.zeros((self.trees, 2**self.depth)),
        )
        if not len(labels):
            return forest
        edges = np.stack([self._edges(column) for column in samples.T])
        binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        margin = np.full(len(labels), forest.prior)
        sample_indices = np.arange(len(labels))

        for tree in range(self.trees):
            probability = _sigmoid(margin)
            gradient, hessian = probability - labels, probability * (1 - probability)
            node = np.zeros(len(labels), np.intp)
            for n_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, n_nodes, gradient, hessian
                )
                forest.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                forest.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], sample_indices] > split_bin[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, w, 2**self.depth) for w in (gradient, hessian)
            )
            forest.leaf[tree] = -self.learning_rate * grad_sum / (hess_sum + self.ridge)
            margin += forest.leaf[tree, node]
        return forest

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return each quantile bin's upper edge, midway to the next value. The last is infinite."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        bin_ids = binned + node * self.bins

        def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
            hists = np.stack(
                [np.bincount(row, weights, n_nodes * self.bins) for row in bin_ids]
            )
            left = (
                hists.reshape(len(bin_ids), n_nodes, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.stack([left, left[..., -1:] - left])

        score = (
            sum_left_right(gradient) ** 2 / (sum_left_right(hessian) + self.ridge)
        ).sum(axis=0)
        is_valid_split = sum_left_right(None).min(axis=0) >= self.min_leaf_rows
        gain = np.where(is_valid_split, score - score[..., -1:], 0).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, self.bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
