"""Gradient boosting with MLlib's log loss, using one Spark aggregation per tree level.

Models trained on the same rows share each pass over the blocks, with the same results as if they
were trained separately.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import SparkSession

from riskmill.models.blocks import STORAGE_LEVEL, Block, settle_worker
from riskmill.models.trees import (
    Growth,
    find_best_splits,
    sample_features,
    weight_and_mean,
)
from riskmill.models.walking import SplitMaskCache, TreeTraversal, pick
from riskmill.runtime import discard_checkpoint

# Fixed-point resolution for residuals, which lie between -4 and 4.
RESIDUAL_UNIT = 2.0**-18

# More than twice a block's largest residual sum, so one double holds both the row count and the
# residual sum exactly.
_ROW_COUNT_UNIT = 2.0**37
# A larger joint histogram of two features would take longer to marginalize than to build.
_MAX_PAIR_CELLS = 2**15
_TREES_PER_CHECKPOINT = 10
_MOST_DIRECT_RESULTS = 128

_ArraysByModel = Mapping[int, np.ndarray]


class _BlockState(NamedTuple):
    """A block with each model's current ``margins`` and next tree's sample mask (``drawn``)."""

    block: Block
    margins: _ArraysByModel
    drawn: _ArraysByModel


class _Round(NamedTuple):
    """A model's last tree, its per-node margin updates, and sampling parameters for the next."""

    walk: TreeTraversal
    steps: np.ndarray
    seed: tuple[int, int]
    share: float


class _Packed(NamedTuple):
    """A losslessly compressed histogram, returned as a task result.

    A result that overflows the Python worker's 64 KB buffer often waits about 40 ms for a TCP
    acknowledgement, which can take longer than building the histogram.
    """

    shape: tuple[int, ...]
    dtype: np.dtype
    content: bytes

    @classmethod
    def of(cls, histogram: np.ndarray) -> "_Packed":
        # Zigzag encoding makes most high bytes zero, and byte shuffling stores them contiguously.
        zigzag = (histogram << 1) ^ (histogram >> 63)
        downcast = zigzag.astype(np.min_scalar_type(zigzag.max()), order="C")
        planes = downcast.reshape(-1, 2).view(np.uint8).T.tobytes()
        return cls(
            downcast.shape, downcast.dtype, pa.compress(planes, "zstd", asbytes=True)
        )

    def unpack(self) -> np.ndarray:
        planes = pa.decompress(
            self.content, math.prod(self.shape) * self.dtype.itemsize, "zstd"
        )
        cells = np.stack(
            np.frombuffer(planes, np.uint8).reshape(2 * self.dtype.itemsize, -1), 1
        )
        zigzag = cells.view(self.dtype).astype(np.int64).reshape(self.shape)
        return (zigzag >> 1) ^ -(zigzag & 1)


class _Booster:
    """Training state for one model: its completed trees, followed by the tree being grown.

    As in MLlib, the first tree fits the labels encoded as -1 and 1 and has weight 1. Each later
    tree fits the residuals and is weighted by the step size.
    """

    def __init__(self, settings: GBTClassifier, subset: int) -> None:
        self.settings = settings
        self.subset = subset
        self.seed = settings.getSeed() % 2**64
        self.random = np.random.default_rng(self.seed)
        self.grown: list[Growth] = []
        self.parents = None
        self.counted = np.zeros(0, np.intp)

    def begin_tree(self) -> _Round:
        tree_index = len(self.grown)
        previous = self.grown[-1] if self.grown else Growth()
        weight = RESIDUAL_UNIT * (self.settings.getStepSize() if tree_index > 1 else 1)
        updates = (weight * weight_and_mean(previous.totals)[1]).astype(np.float32)
        self.grown.append(Growth())
        self.parents, self.counted = None, np.zeros(1, np.intp)
        sample_rate = self.settings.getSubsamplingRate()
        return _Round(
            TreeTraversal(previous.tree), updates, (self.seed, tree_index), sample_rate
        )

    def wanted(self) -> tuple[TreeTraversal, np.ndarray] | None:
        """Return the current tree and the nodes that need histograms, or None if it is complete."""
        growth = self.grown[-1]
        if len(self.counted) and growth.tree.depth < self.settings.getMaxDepth():
            return TreeTraversal(growth.tree), growth.open_nodes[self.counted]
        return None

    def add_level(self, node_histograms: np.ndarray) -> None:
        """Grow the current tree by one level, using histogram subtraction.

        Only the smaller sibling is aggregated; subtracting it from the parent gives the other.
        """
        histogram = node_histograms
        if self.parents is not None:
            histogram = np.repeat(self.parents - node_histograms, 2, axis=0)
            histogram[self.counted] = node_histograms
        features = sample_features(self.random, *histogram.shape[:2], self.subset)
        candidates = histogram[np.arange(len(histogram))[:, None], features]
        splits = find_best_splits(
            candidates, features, self.settings.getMinInstancesPerNode()
        )
        self.grown[-1], self.parents = (
            self.grown[-1].split(splits),
            histogram[splits.gain > 0],
        )
        smaller_side = splits.sides[splits.gain > 0, :, 0].argmin(1)
        self.counted = 2 * np.arange(len(smaller_side)) + smaller_side


def fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD,
    settings: Sequence[GBTClassifier],
    subsets: Sequence[int],
) -> list[list[Growth]]:
    """Fit and return the trees for each classifier in ``settings``.

    ``subsets`` gives each classifier's number of candidate features per split.
    """
    boosters = list(map(_Booster, settings, subsets))
    states = prev_states = blocks.map(lambda block: _BlockState(block, {}, {}))
    last_checkpoint = None
    try:
        for iteration in range(max(classifier.getMaxIter() for classifier in settings)):
            active = {
                i: b
                for i, b in enumerate(boosters)
                if iteration < b.settings.getMaxIter()
            }
            rounds = {
                model_id: booster.begin_tree() for model_id, booster in active.items()
            }
            prev_states, states = states, states.map(
                partial(_advance_state, rounds)
            ).persist(STORAGE_LEVEL)
            if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                states.checkpoint()
            while pending := {
                i: nodes for i, b in active.items() if (nodes := b.wanted())
            }:
                aggregate = partial(
                    _build_histograms, pending, settings[0].getMaxBins(), iteration == 0
                )
                for model_id, histogram in _total(
                    states.mapPartitions(aggregate)
                ).items():
                    active[model_id].add_level(histogram)
            prev_states.unpersist()
            if states.isCheckpointed():
                discard_checkpoint(spark, last_checkpoint)
                # Cache locality pins every pass to the executors that were initially available.
                # Reading from the checkpoint lets Spark redistribute the blocks.
                last_checkpoint = states.unpersist()
    finally:
        prev_states.unpersist()
        states.unpersist()
        discard_checkpoint(spark, last_checkpoint)
    return [booster.grown for booster in boosters]


def _total(histograms: RDD) -> _ArraysByModel:
    if histograms.getNumPartitions() > _MOST_DIRECT_RESULTS:
        return histograms.treeReduce(_merge_histograms)
    packed_rdd = histograms.map(
        lambda by_model: {i: _Packed.of(by_model[i]) for i in by_model}
    )
    unpacked = (
        {i: by_model[i].unpack() for i in by_model} for by_model in packed_rdd.collect()
    )
    return reduce(_merge_histograms, unpacked)


def _merge_histograms(first: _ArraysByModel, second: _ArraysByModel) -> _ArraysByModel:
    return {i: first.get(i, 0) + second.get(i, 0) for i in {*first, *second}}


def _advance_state(rounds: Mapping[int, _Round], state: _BlockState) -> _BlockState:
    # Models with the same seed and sample rate share one mask, so each pass reads it only once.
    @cache
    def sample_rows(seed: tuple[int, int], sample_rate: float) -> np.ndarray:
        rng = np.random.default_rng([*seed, block.number, 1])
        return rng.random(len(block.labels), np.float32) < sample_rate

    settle_worker()
    block = state.block
    split_masks = SplitMaskCache(state.block.bins)
    margins = {}
    sample_masks = {}
    for model_id, (traversal, updates, seed, sample_rate) in rounds.items():
        margins[model_id] = state.margins.get(model_id, 0) + traversal.outputs(
            split_masks, updates
        )
        sample_masks[model_id] = sample_rows(seed, sample_rate)
    return _BlockState(block, margins, sample_masks)


def _build_histograms(
    wanted: Mapping[int, tuple[TreeTraversal, np.ndarray]],
    bins: int,
    is_first: bool,
    states: Iterator[_BlockState],
) -> Iterator[_ArraysByModel]:
    """Yield one partition's residual histograms for the requested nodes, keyed by model."""

    def aggregate_block(state: _BlockState) -> _ArraysByModel:
        block, histograms = state.block, {}
        split_masks = SplitMaskCache(block.bins)
        pairs = _pair_features(block.bins, bins)
        for model_id, (traversal, nodes) in wanted.items():
            use_pairs = len(nodes) * bins**2 <= _MAX_PAIR_CELLS
            columns, n_codes = (pairs, bins**2) if use_pairs else (block.bins, bins)
            margins = state.margins[model_id]
            sample_mask = state.drawn[model_id]
            if traversal.levels:
                rows, node_indices = traversal.members(split_masks, nodes, sample_mask)
                weights = _weights(
                    block.labels.take(rows), margins.take(rows), is_first
                )
                node_offsets = node_indices * np.uint16(n_codes)
                cell_ids = (pick(column, rows) + node_offsets for column in columns)
            else:
                # The root holds most rows, so zero-weight the unsampled ones instead of filtering.
                weights, cell_ids = (
                    _weights(block.labels, margins, is_first) * sample_mask,
                    columns,
                )
            tables = (
                np.bincount(ids, weights, len(nodes) * n_codes) for ids in cell_ids
            )
            sums = (
                _unpair_histograms(tables, len(block.bins), bins)
                if use_pairs
                else list(tables)
            )
            sums = np.reshape(sums, (-1, len(nodes), bins))
            counts = np.rint(sums / _ROW_COUNT_UNIT)
            histograms[model_id] = np.array(
                [counts, sums - counts * _ROW_COUNT_UNIT], np.int64
            )
        return histograms

    settle_worker()
    totals = reduce(_merge_histograms, map(aggregate_block, states), {})
    yield {model_id: total.transpose(2, 1, 3, 0) for model_id, total in totals.items()}


def _weights(labels: np.ndarray, margins: np.ndarray, is_first: bool) -> np.ndarray:
    """Pack a count of one and the quantized residual into a single histogram weight per row."""
    targets = 2.0 * labels - 1
    if not is_first:
        targets = 4 * targets / (1 + np.exp(2 * targets * margins))
    return np.rint(targets / RESIDUAL_UNIT) + _ROW_COUNT_UNIT


def _pair_features(features: np.ndarray, bins: int) -> np.ndarray:
    """Encode pairs of binned features as joint bin indices, halving the histograms to build.

    If the number of features is odd, the middle feature appears in two pairs.
    """
    n_pairs = (len(features) + 1) // 2
    pairs = np.empty((n_pairs, features.shape[1]), np.uint16)
    for pair, first, second in zip(pairs, features, features[-n_pairs:]):
        pair[:] = first
        pair *= bins
        pair += second
    return pairs


def _unpair_histograms(
    tables: Iterable[np.ndarray], n_features: int, bins: int
) -> list[np.ndarray]:
    """Marginalize the joint histograms of feature pairs into per-feature sums by node and bin."""
    ones = np.ones(bins)
    joint_histograms = (table.reshape(-1, bins, bins) for table in tables)
    first_sums, second_sums = zip(
        *((joint @ ones, ones @ joint) for joint in joint_histograms)
    )
    return [*first_sums, *second_sums[n_features % 2 :]]
