"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `l2` regularises leaf values; `min_weight` is the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_weight: float = 0.5
    min_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, with their nodes in breadth-first order.

    Node n sends a row to node 2n + 2 if its value of `features[tree, n]` exceeds
    `thresholds[tree, n]`, and otherwise to 2n + 1. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> BoostedTrees:
        """Fit by minimising logistic loss on labels in [0, 1]. With no training rows, the model predicts 0.5."""
        base_logit = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        num_trees = settings.trees if len(values) else 0
        num_leaves = 2**settings.depth
        shape = (num_trees, num_leaves - 1)
        model = cls(
            base_logit,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros((num_trees, num_leaves)),
        )
        if num_trees:
            edges = np.array([_bin_edges(column, settings.bins) for column in values.T])
            binned = np.array(
                [
                    np.searchsorted(column_edges, column)
                    for column_edges, column in zip(edges, values.T)
                ]
            )
            logits = np.full(len(values), base_logit)
            for tree in range(num_trees):
                probs = _logistic(logits)
                features, split_bins, leaf_values, leaf_ids = _grow_tree(
                    binned, labels - probs, probs * (1 - probs), settings
                )
                model.features[tree], model.leaves[tree] = features, leaf_values
                model.thresholds[tree] = edges[features, split_bins]
                logits += leaf_values[leaf_ids]
        return model

    def chances(self, values: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is level-wise, vectorised over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[row, self.features[tree, nodes]]
                    > self.thresholds[tree, nodes]
                )
            )
        return _logistic(
            self.base + self.leaves[tree, nodes - num_internal_nodes].sum(axis=1)
        )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each bin. The last edge is infinite.

    Half of the edges are quantiles. The rest are evenly spaced, so that outliers can also be separated.
    """
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    edges = np.unique(
        [np.quantile(column, fractions), column.min() + fractions * np.ptp(column)]
    )
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree; return each split's feature and last left bin, the leaf values, and each row's leaf index."""
    rows = np.arange(binned.shape[1])
    num_bins = settings.bins
    nodes, features, split_bins = np.zeros(len(rows), np.intp), [], []
    for num_nodes in 2 ** np.arange(settings.depth):
        hist_indices = binned + nodes * num_bins
        left_residual, left_hessian = (
            np.stack(
                [
                    np.bincount(idx, weights, num_nodes * num_bins).reshape(
                        num_nodes, num_bins
                    )
                    for idx in hist_indices
                ],
                1,
            ).cumsum(2)
            for weights in (residuals, hessians)
        )
        residual_sum = left_residual[..., -1:]
        hessian_sum = left_hessian[..., -1:]
        gains = (
            left_residual**2 / (left_hessian + settings.l2)
            + (residual_sum - left_residual) ** 2
            / (hessian_sum - left_hessian + settings.l2)
            - residual_sum**2 / (hessian_sum + settings.l2)
        )
        gains[
            np.minimum(left_hessian, hessian_sum - left_hessian) < settings.min_weight
        ] = 0
        best_feature = gains.max(axis=2).argmax(axis=1)
        bin_gains = gains[np.arange(num_nodes), best_feature]
        is_best = bin_gains == bin_gains.max(axis=1, keepdims=True)
        # Empty bins tie on gain; choose the middle one to leave the widest margin on both sides.
        middle_bin = (
            2 * is_best.cumsum(axis=1) >= is_best.sum(axis=1, keepdims=True)
        ).argmax(axis=1)
        split_bin = np.where(
            bin_gains.max(axis=1) > settings.min_gain, middle_bin, num_bins - 1
        )
        nodes = 2 * nodes + (binned[best_feature[nodes], rows] > split_bin[nodes])
        features.append(best_feature)
        split_bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**settings.depth)
        for weights in (residuals, hessians)
    )
    leaf_values = settings.learning_rate * residual_sum / (hessian_sum + settings.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes
