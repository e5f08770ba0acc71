"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orderwake.llm.training import sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, prior: float = 0.5
    ) -> Forest:
        """Fit by minimising log loss. ``prior`` has the weight of one sample and is predicted if there is no data."""
        base_rate = (labels.sum() + prior) / (len(labels) + 1)
        base_logit = float(np.log(base_rate / (1 - base_rate)))
        bin_edges = np.array([self._cuts(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )
        rng = np.random.default_rng(self.seed)
        logits = np.full(len(labels), base_logit)
        trees = []
        for _ in range(self.trees):
            feature_subset = rng.permutation(len(bin_edges))[
                : max(1, round(self.feature_share * len(bin_edges)))
            ]
            probs = sigmoid(logits)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            features, split_bins, leaf_values, leaf_ids = self._grow(
                binned[feature_subset], residuals, hessians
            )
            logits += leaf_values[leaf_ids]
            trees.append(
                (
                    feature_subset[features],
                    bin_edges[feature_subset[features], split_bins],
                    leaf_values,
                )
            )
        return Forest(
            base_logit, *(np.array(field) for field in zip(*trees, strict=True))
        )

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of approximate quantile bins, midway between values and padded with infinity."""
        values, counts = np.unique(column, return_counts=True)
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, self.bins) * len(column) / self.bins
        )
        lower_idx = (
            np.unique(np.minimum(quantiles, len(values) - 2))
            if len(values) > 1
            else np.array([], int)
        )
        return np.append(
            (values[lower_idx] + values[lower_idx + 1]) / 2,
            np.full(self.bins - len(lower_idx), np.inf),
        )

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level. Return its split features, split bins, leaf values and each row's leaf."""
        rows = np.arange(len(residuals))
        nodes, features, split_bins = np.zeros_like(rows), [], []
        for level in range(self.depth):
            feature_gains = [
                self._gains(nodes * self.bins + bins, 1 << level, residuals, hessians)
                for bins in binned
            ]
            gains = np.stack(feature_gains, axis=1)
            best_feature, best_bin = np.divmod(
                gains.reshape(1 << level, -1).argmax(axis=1), self.bins
            )
            best_bin[gains.max(axis=(1, 2)) <= 0] = self.bins - 1
            nodes = 2 * nodes + (binned[best_feature[nodes], rows] > best_bin[nodes])
            features.append(best_feature)
            split_bins.append(best_bin)
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 1 << self.depth)
            for weights in (residuals, hessians)
        )
        leaf_values = self.learning_rate * residual_sum / (hessian_sum + self.l2)
        return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes

    def _gains(
        self,
        node_bins: np.ndarray,
        num_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the gain of splitting each node after each bin, using one feature's histograms."""
        histograms = [
            np.bincount(node_bins, weights, num_nodes * self.bins)
            for weights in (residuals, hessians, None)
        ]
        left = np.reshape(histograms, (-1, num_nodes, self.bins)).cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        scores = [
            stats[0] ** 2 / (stats[1] + self.l2) for stats in (left, right, parent)
        ]
        return np.where(
            np.minimum(left[2], right[2]) >= self.min_leaf_rows,
            scores[0] + scores[1] - scores[2],
            0,
        )
