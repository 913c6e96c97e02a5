"""Random forest training, with one histogram shuffle (keyed by tree) per level and tree group."""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.ml.classification import RandomForestClassifier

from riskmill.models.blocks import Block, settle_worker
from riskmill.models.trees import (
    Growth,
    Splits,
    Tree,
    find_best_splits,
    sample_features,
)
from riskmill.models.walking import SplitMaskCache, TreeTraversal, pick

# Limits histogram memory per task, like MLlib's maxMemoryInMB.
_CELLS_PER_PASS = 8_000_000
_NUM_DRAW_VALUES = 2**16


class _Level(NamedTuple):
    """A partially grown tree, its open ``nodes``, and each node's candidate split ``features``."""

    tree: Tree
    nodes: np.ndarray
    features: np.ndarray


def grow_forest(
    blocks: RDD,
    settings: RandomForestClassifier,
    num_features: int,
    subset: int,
    class_weights: tuple[float, float],
) -> list[Growth]:
    """Grow each tree on its own bootstrap sample, considering ``subset`` features per split."""
    seed = settings.getSeed() % 2**64
    bins = settings.getMaxBins()
    min_rows = settings.getMinInstancesPerNode()
    sample_count_lookup = _build_sample_count_lookup(
        settings.getSubsamplingRate(), settings.getBootstrap()
    )
    rng = np.random.default_rng(seed)
    tree_states = [Growth()] * settings.getNumTrees()
    for _ in range(settings.getMaxDepth()):
        levels = {
            tree_id: _Level(
                tree, nodes, sample_features(rng, len(nodes), num_features, subset)
            )
            for tree_id, (tree, _, _, nodes) in enumerate(tree_states)
            if len(nodes)
        }
        for group in _group_levels_into_passes(levels, bins):
            broadcast_levels = blocks.context.broadcast(group)
            best_splits = (
                blocks.mapPartitions(
                    partial(_count, broadcast_levels, bins, seed, sample_count_lookup)
                )
                .partitionBy(blocks.getNumPartitions())
                .mapPartitions(
                    partial(_choose_splits, broadcast_levels, min_rows, class_weights)
                )
                .collect()
            )
            broadcast_levels.destroy()
            for tree_id, splits in best_splits:
                tree_states[tree_id] = _close_unsplittable_nodes(
                    tree_states[tree_id].split(splits), min_rows
                )
    return tree_states


def _build_sample_count_lookup(rate: float, bootstrap: bool) -> np.ndarray:
    """Build a lookup from a uniform 16-bit value to the number of times a tree samples a row."""
    poisson_pmf = [math.exp(-rate) * rate**n / math.factorial(n) for n in range(12)]
    cdf = np.cumsum(poisson_pmf if bootstrap else [1 - rate])
    return np.searchsorted(
        cdf, (np.arange(_NUM_DRAW_VALUES) + 0.5) / _NUM_DRAW_VALUES
    ).astype(np.uint8)


def _group_levels_into_passes(
    levels: Mapping[int, _Level], bins: int
) -> Iterator[dict[int, _Level]]:
    group, num_cells = {}, 0
    for tree_id, level in levels.items():
        group[tree_id], num_cells = level, num_cells + level.features.size * bins
        if num_cells >= _CELLS_PER_PASS:
            yield group
            group, num_cells = {}, 0
    if group:
        yield group


def _close_unsplittable_nodes(tree_state: Growth, least_rows: int) -> Growth:
    row_counts, defaults = tree_state.totals[tree_state.open_nodes].T
    is_splittable = (
        (row_counts >= 2 * least_rows) & (defaults > 0) & (defaults < row_counts)
    )
    return tree_state._replace(open_nodes=tree_state.open_nodes[is_splittable])


def _count(
    levels: Broadcast, bins: int, seed: int, copies: np.ndarray, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's row counts per tree, by candidate feature, open node, class and bin."""
    settle_worker()
    histogram_states = {}
    for tree_id, (tree, nodes, features) in levels.value.items():
        # Rows in finalized leaves are counted in an extra slot, which is dropped at the end.
        node_slots = np.full(len(tree.left), len(nodes))
        node_slots[nodes] = np.arange(len(nodes))
        candidate_features = np.pad(features.T, [(0, 0), (0, 1)]).astype(
            np.intp, order="C"
        )
        counts = np.zeros(
            (len(candidate_features), (len(nodes) + 1) * bins * 2), np.uint32
        )
        histogram_states[tree_id] = (
            TreeTraversal(tree),
            node_slots,
            candidate_features,
            counts,
        )
    for block in blocks:
        # All trees share these values and process the block while it is in the CPU cache.
        mask_cache = SplitMaskCache(block.bins)
        num_rows = len(block.labels)
        class_bins = (
            block.bins + block.labels.astype(np.min_scalar_type(2 * bins - 1)) * bins
        )
        for tree_id, (
            traversal,
            node_slots,
            candidate_features,
            counts,
        ) in histogram_states.items():
            rng = np.random.default_rng([seed, tree_id, block.number, 1])
            draws = rng.bit_generator.random_raw(num_rows // 4 + 1).view(np.uint16)
            sample_counts = pick(copies, draws[:num_rows])
            rows = np.flatnonzero(sample_counts > 0)
            row_slots = traversal.outputs(mask_cache, node_slots, rows)
            sample_counts = pick(sample_counts, rows).astype("u4")
            slot_offsets = (row_slots * (2 * bins)).astype(
                np.min_scalar_type(counts.shape[1])
            )
            for histogram, feature_offsets in zip(
                counts, candidate_features * num_rows
            ):
                indices = pick(feature_offsets, row_slots)
                indices += rows
                indices[:] = slot_offsets + pick(class_bins.ravel(), indices)
                np.add.at(histogram, indices, sample_counts)
    for tree_id, (*_, counts) in histogram_states.items():
        counts = counts.reshape(len(counts), -1, 2, bins)[:, :-1]
        yield tree_id, counts.astype(np.min_scalar_type(counts.max()))


def _choose_splits(
    levels: Broadcast,
    least_rows: int,
    class_weights: tuple[float, float],
    parts: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, Splits]]:
    totals = {}
    for tree_id, counts in parts:
        totals[tree_id] = np.add(
            totals.get(tree_id, 0), counts, totals.get(tree_id), dtype=np.int64
        )
    for tree_id, counts in totals.items():
        non_defaults, defaults = counts.transpose(2, 1, 0, 3)
        histogram = np.stack([non_defaults + defaults, defaults], -1)
        yield tree_id, find_best_splits(
            histogram, levels.value[tree_id].features, least_rows, class_weights
        )
