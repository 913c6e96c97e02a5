"""Histogram-based decision trees over binned features, grown level by level.

A histogram holds the row count and target sum per node, feature and bin. Both are integers, so
merging histograms gives identical results in any order and on any cluster.
"""

from typing import NamedTuple

import numpy as np

MAX_BINS = 256


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays, with parents before their children.

    Rows whose ``feature`` bin is at most ``last_bin`` go to node ``left``, and the rest go to
    ``left + 1``. A leaf points to itself.
    """

    feature: np.ndarray = np.zeros(1, np.int32)
    last_bin: np.ndarray = np.full(1, MAX_BINS - 1, np.uint8)
    left: np.ndarray = np.zeros(1, np.int32)
    depth: int = 0

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))


class Splits(NamedTuple):
    """The best split per node. ``sides`` holds the row count and target sum of each child."""

    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


class Growth(NamedTuple):
    """A tree's training state: per-node statistics and the open nodes to split next.

    ``totals`` holds each node's row count and target sum.
    """

    tree: Tree = Tree()
    gain: np.ndarray = np.zeros(1)
    totals: np.ndarray = np.zeros((1, 2), np.int64)
    open_nodes: np.ndarray = np.zeros(1, np.int32)

    def split(self, splits: Splits) -> "Growth":
        """Add a level by splitting each open node with positive gain into two open children."""
        has_gain = splits.gain > 0
        parents = self.open_nodes[has_gain]
        num_nodes = len(self.gain)
        children = np.arange(num_nodes, num_nodes + 2 * len(parents), dtype=np.int32)
        feature = np.append(self.tree.feature, np.zeros_like(children))
        last_bin = np.append(
            self.tree.last_bin, np.full(len(children), MAX_BINS - 1, np.uint8)
        )
        left = np.append(self.tree.left, children)
        gain = np.append(self.gain, 0 * children)
        feature[parents], last_bin[parents] = (
            splits.feature[has_gain],
            splits.last_bin[has_gain],
        )
        left[parents], gain[parents] = children[::2], splits.gain[has_gain]
        totals = np.concatenate([self.totals, splits.sides[has_gain].reshape(-1, 2)])
        totals[self.open_nodes] = splits.sides.sum(1)
        return Growth(
            Tree(feature, last_bin, left, self.tree.depth + 1), gain, totals, children
        )


def find_best_splits(
    histogram: np.ndarray,
    features: np.ndarray,
    min_rows: int,
    class_weights: tuple[float, float] = (1.0, 1.0),
) -> Splits:
    """Find the split with the largest variance reduction among each node's ``features``.

    For binary targets, optionally weighted by ``class_weights``, this is half the Gini gain.
    """
    left = histogram.cumsum(2, dtype=np.int64)
    right = left[:, :, -1:] - left
    left_weight, left_mean = weight_and_mean(left, class_weights)
    right_weight, right_mean = weight_and_mean(right, class_weights)
    with np.errstate(invalid="ignore"):
        balance = left_weight * right_weight / (left_weight + right_weight) ** 2
    is_valid = np.minimum(left[..., 0], right[..., 0]) >= min_rows
    gain = np.where(is_valid, balance * (left_mean - right_mean) ** 2, 0)
    nodes = np.arange(len(gain))
    feature_slot, last_bin = np.divmod(
        gain.reshape(len(nodes), -1).argmax(1), gain.shape[2]
    )
    best_index = nodes, feature_slot, last_bin
    child_totals = np.stack([left[best_index], right[best_index]], 1)
    return Splits(
        features[nodes, feature_slot], last_bin, gain[best_index], child_totals
    )


def weight_and_mean(
    totals: np.ndarray, class_weights: tuple[float, float] = (1.0, 1.0)
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the total weight and weighted target mean from (row count, target sum) pairs."""
    row_counts = totals[..., 0]
    target_sums = totals[..., 1]
    weight = (
        class_weights[0] * (row_counts - target_sums) + class_weights[1] * target_sums
    )
    return weight, class_weights[1] * target_sums / np.where(row_counts > 0, weight, 1)


def sample_features(
    rng: np.random.Generator, num_nodes: int, num_features: int, subset_size: int
) -> np.ndarray:
    """Sample ``subset_size`` distinct feature indices per node, sorted in ascending order."""
    return np.sort(
        rng.random((num_nodes, num_features)).argsort(1)[:, :subset_size], 1
    ).astype(np.int32)
