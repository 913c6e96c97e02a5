"""Tests for vectorized decision tree traversal, using synthetic trees and rows."""

import numpy as np
import pytest

from riskmill.models import walking
from riskmill.models.trees import Growth, Splits
from riskmill.models.walking import SplitMaskCache, TreeTraversal


def make_random_growth(rng, depth, split_fraction=1.0):
    growth = Growth()
    for _ in range(depth):
        size = len(growth.open_nodes)
        gain = 1.0 * (rng.permutation(size) < split_fraction * size)
        features = rng.integers(25, size=size)
        thresholds = rng.integers(31, size=size)
        growth = growth.split(
            Splits(features, thresholds, gain, np.ones((size, 2, 2), np.int64))
        )
    return growth


def find_leaf(tree, row):
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.last_bin[node])
    return node


@pytest.mark.parametrize("share_of_forks", [1.0, 0.7])
@pytest.mark.parametrize("depth", [0, 1, 7, 8, 12])
def test_traversal_returns_leaf_outputs_with_bounded_comparisons(depth, share_of_forks):
    rng = np.random.default_rng(depth)
    tree = make_random_growth(rng, depth, share_of_forks).tree
    cache = SplitMaskCache(rng.integers(32, size=(25, 1001), dtype=np.uint8))
    node_values = rng.random((len(tree.left), 2))
    row_ids = np.arange(0, 1001, 3)
    expected = node_values[[find_leaf(tree, row) for row in cache.bins.T]]
    assert np.array_equal(TreeTraversal(tree).outputs(cache, node_values), expected)
    assert np.array_equal(
        TreeTraversal(tree).outputs(cache, node_values, row_ids), expected[row_ids]
    )
    assert TreeTraversal(tree).outputs(cache, node_values, row_ids[:0]).shape == (0, 2)
    assert len(cache) < 128


@pytest.mark.parametrize("width", [25, 2500], ids=["narrow", "wide"])
def test_each_deep_level_uses_two_lookups_per_row(width, monkeypatch):
    rng = np.random.default_rng(width)
    tree = make_random_growth(rng, 12, 0.95).tree
    thresholds = np.where(tree.is_leaf, 255, rng.integers(255, size=len(tree.left)))
    tree = tree._replace(
        feature=tree.feature * (width // 25), last_bin=thresholds.astype(np.uint8)
    )
    cache = SplitMaskCache(rng.integers(256, size=(width, 1001), dtype=np.uint8))
    lookups, original_pick = [], walking.pick
    monkeypatch.setattr(
        walking, "pick", lambda *args: lookups.append(1) or original_pick(*args)
    )
    leaves = TreeTraversal(tree).outputs(cache, np.arange(len(tree.left)))
    assert leaves.tolist() == [find_leaf(tree, row) for row in cache.bins.T]
    assert len(lookups) == 2 * (tree.depth - walking._TOP_LEVELS) + 1
