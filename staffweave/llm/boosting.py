"""Gradient-boosted binary classifier with monotonic constraints (Friedman, 2001; Chen and Guestrin, 2016).

All trees are complete and have the same depth, with their nodes stored in three flat arrays. Node `i` has children
`2i + 1` and `2i + 2`, so traversal is vectorized across all rows and trees, with one array operation per level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from staffweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class Forest:
    """Tree ensemble. Rows go right when `feature` exceeds `threshold`; log-odds are `bias` plus the leaf values."""

    depth: int
    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        roots = np.arange(0, len(self.value), _node_count(self.depth))
        nodes = np.broadcast_to(roots, (len(features), len(roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = 2 * nodes - roots + 1 + goes_right
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each feature is split into `bins` quantile bins, and `l2` regularizes leaf values."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit an ensemble by minimizing logistic loss. With no training rows, it always predicts 0.5.

        The probability is non-decreasing in features constrained as `RISING` and non-increasing in `FALLING` ones.
        """
        bin_edges = np.stack([self._cuts(column) for column in features.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T, strict=True)
            ]
        )
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        log_odds = np.full(len(features), bias)
        constraints = np.array(constraints)
        trees = []
        for _ in range(self.trees):
            probs = _sigmoid(log_odds)
            feature, split_bin, value, leaves = self._grow(
                binned, probs - labels, probs * (1 - probs), constraints
            )
            log_odds += self.learning_rate * value[leaves]
            trees.append(
                (feature, bin_edges[feature, split_bin], self.learning_rate * value)
            )
        return Forest(self.depth, bias, *map(np.concatenate, zip(*trees, strict=True)))

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, midway between each quantile and the next value. Unused bins get infinity."""
        values, counts = np.unique(column, return_counts=True)
        quantiles = np.unique(
            np.searchsorted(
                np.cumsum(counts), len(column) * np.arange(1, self.bins) / self.bins
            )
        )
        lower = quantiles[quantiles < len(values) - 1]
        return np.concatenate(
            [
                (values[lower] + values[lower + 1]) / 2,
                np.full(self.bins - len(lower), np.inf),
            ]
        )

    def _grow(
        self,
        binned: np.ndarray,
        grad: np.ndarray,
        hess: np.ndarray,
        constraints: np.ndarray,
    ) -> tuple:
        """Grow a tree level by level. Return each node's feature, last left bin and value, and each row's leaf.

        A split on a constrained feature must order its child values accordingly. Their midpoint then bounds the values
        in both subtrees, which keeps the whole tree monotonic. A node with no gain sends every row to its left child.
        """
        num_nodes = _node_count(self.depth)
        feature = np.zeros(num_nodes, int)
        split_bin = np.full(num_nodes, self.bins - 1)
        value = np.zeros(num_nodes)
        low = np.full(num_nodes, -np.inf)
        high = np.full(num_nodes, np.inf)
        node_ids = np.zeros(len(grad), int)
        for level in range(self.depth):
            nodes = np.arange(_node_count(level - 1), _node_count(level))
            left = self._sums_up_to_bins(
                binned, node_ids - nodes[0], len(nodes), grad, hess
            )
            right = left[..., -1:] - left
            bounds = (low[nodes, None, None], high[nodes, None, None])
            left_value, left_loss = self._leaf(*left[:2], *bounds)
            right_value, right_loss = self._leaf(*right[:2], *bounds)
            is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
            is_valid &= constraints[:, None] * (right_value - left_value) >= 0
            gains = np.where(
                is_valid, left_loss[..., -1:] - left_loss - right_loss, 0
            ).reshape(len(nodes), -1)

            is_split = gains.max(axis=1) > 1e-9
            best_split = np.where(is_split, gains.argmax(axis=1), self.bins - 1)
            feature[nodes], split_bin[nodes] = np.divmod(best_split, self.bins)
            best_idx = nodes - nodes[0], feature[nodes], split_bin[nodes]
            midpoint = (left_value[best_idx] + right_value[best_idx]) / 2
            sign = constraints[feature[nodes]] * is_split
            for children, values, side in (
                (2 * nodes + 1, left_value, -sign),
                (2 * nodes + 2, right_value, sign),
            ):
                value[children] = values[best_idx]
                low[children] = np.where(side > 0, midpoint, low[nodes])
                high[children] = np.where(side < 0, midpoint, high[nodes])
            node_ids = (
                2 * node_ids
                + 1
                + (
                    binned[feature[node_ids], np.arange(len(grad))]
                    > split_bin[node_ids]
                )
            )
        return feature, split_bin, value, node_ids

    def _sums_up_to_bins(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        num_nodes: int,
        *weights: np.ndarray
    ) -> np.ndarray:
        """Return cumulative histograms indexed by weight, node, feature and bin. An extra last weight counts rows."""
        flat_bins = binned + node_ids * self.bins
        sums = [
            [np.bincount(idx, weight, num_nodes * self.bins) for idx in flat_bins]
            for weight in (*weights, None)
        ]
        return (
            np.array(sums, float)
            .reshape(len(sums), len(binned), num_nodes, self.bins)
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )

    def _leaf(
        self, grad: np.ndarray, hess: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple:
        """Return the Newton step clipped to the bounds, and the estimated change in loss."""
        step = np.clip(-grad / (hess + self.l2), low, high)
        return step, step * (grad + step * (hess + self.l2) / 2)


def _node_count(depth: int) -> int:
    return 2 ** (depth + 1) - 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
