"""Gradient-boosted trees with calibrated probabilities, small enough to ship in a task closure.

The trees are oblivious: all nodes at a level use the same split. A leaf index is therefore a few
comparisons read as bits, so a batch is scored with vectorized operations where its features are
computed, without exploding spans into separate rows for inference.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees: level ``d`` of tree ``t`` splits feature ``asked[t, d]`` at ``cuts[t, d]``."""

    asked: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
        n_bins: int = 32,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        quantiles = np.linspace(0, 1, n_bins - 1)
        edges = [
            np.quantile(np.unique(col), quantiles, method="lower") for col in features.T
        ]
        binned = np.stack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, features.T)
            ]
        )
        split_features = np.zeros((trees, depth), int)
        thresholds = np.zeros((trees, depth))
        leaf_values = np.zeros((trees, 1 << depth))
        scores = np.zeros(len(labels))
        for tree in range(trees):
            probs = _sigmoid(scores)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf = np.zeros(len(labels), int)
            for level in range(depth):
                gains = [
                    _split_gains(leaf * n_bins + col, residuals, hessians, n_bins)
                    for col in binned
                ]
                feature, edge = np.unravel_index(np.argmax(gains), np.shape(gains))
                split_features[tree, level], thresholds[tree, level] = (
                    feature,
                    edges[feature][edge],
                )
                leaf += (binned[feature] > edge) << level
            resid_sum, hess_sum = (
                np.bincount(leaf, w, 1 << depth) for w in (residuals, hessians)
            )
            leaf_values[tree] = learning_rate * resid_sum / (hess_sum + 1)
            scores += leaf_values[tree, leaf]
        return cls(split_features, thresholds, leaf_values)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw score: the sum of its leaf values across all trees."""
        bits = 1 << np.arange(self.asked.shape[1])
        total = np.zeros(len(features))
        for split_features, thresholds, leaf_values in zip(
            self.asked, self.cuts, self.leaves
        ):
            total += leaf_values[(features[:, split_features] > thresholds) @ bits]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.scores(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out rows with Platt scaling."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([self.scores(features), np.ones(len(labels))])
        weights = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(inputs @ weights)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=weights[0], intercept=weights[1])


def _split_gains(
    leaf_bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the gain of each split threshold of one feature, summed over all leaves.

    ``leaf_bins`` encodes each row's leaf and bin as ``leaf * n_bins + bin``.
    """
    size = (leaf_bins.max() // n_bins + 1) * n_bins
    resid_sum, hess_sum = (
        np.bincount(leaf_bins, w, size).reshape(-1, n_bins).cumsum(axis=1)
        for w in (residuals, hessians)
    )
    right_gain = (resid_sum[:, -1:] - resid_sum) ** 2 / (
        hess_sum[:, -1:] - hess_sum + 1
    )
    return (resid_sum**2 / (hess_sum + 1) + right_gain).sum(axis=0)[:-1]
