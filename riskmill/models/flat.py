"""Flat array representation of large tree ensembles for vectorized scoring.

MLlib deserializes all nodes into objects in every task and traverses them row by row, causing a
CPU cache miss at almost every step. The flat arrays produce the same probabilities.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from riskmill.models.blocks import BLOCK_ROWS, find_bins, settle_worker
from riskmill.models.trees import MAX_BINS, Tree
from riskmill.models.walking import SplitMaskCache, TreeTraversal
from riskmill.runtime import ship_library
from riskmill.schema import LABEL, quoted

# For smaller models, the cost of transferring rows to Python outweighs the speedup.
_NODES_WORTH_ARRAYS = 8000
_MAX_LOG_LOSS = -math.log(1e-15)
_NODE_SELECT_EXPRS = (
    "treeID AS tree",
    "nodeData.id",
    "nodeData.leftChild AS left",
    "nodeData.rightChild AS right",
    "nodeData.split.featureIndex AS feature",
    "nodeData.split.numCategories AS categories",
    "nvl(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    "nodeData.prediction",
    "nodeData.gain",
    "nodeData.impurityStats[0] AS non_defaults",
    "nodeData.impurityStats[1] AS defaults",
)

_flat_model_cache: WeakKeyDictionary[Model, Broadcast] = WeakKeyDictionary()


class FlatModel(NamedTuple):
    """An ensemble of ``trees`` over features binned at the model's split thresholds (``cuts``).

    ``outputs`` holds, per tree and node, the margin contribution for a boosted model or both class
    probabilities for a forest. A forest's ``improvements`` sum gain times node weight by feature.
    """

    cuts: list[np.ndarray]
    trees: list[Tree]
    outputs: list[np.ndarray]
    is_boosted: bool
    improvements: np.ndarray | None

    def running_totals(
        self, traversals: Sequence[TreeTraversal], vectors: pa.Array
    ) -> Iterator[np.ndarray]:
        """Yield each row's cumulative output after each tree, updating one array in place."""
        values = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
        if np.isnan(values).any():
            raise ValueError("Cannot score a row with a missing feature")
        mask_cache = SplitMaskCache(
            np.array(list(map(find_bins, self.cuts, values.T)), np.uint8)
        )
        total = np.zeros((len(values), *self.outputs[0].shape[1:]))
        for traversal, outputs in zip(traversals, self.outputs):
            total += traversal.outputs(mask_cache, outputs)
            yield total


def flatten(spark: SparkSession, model: Model, folder: str) -> None:
    """Build, broadcast and cache a ``FlatModel`` from the copy of ``model`` saved in ``folder``.

    Small or unsupported models are skipped.
    """
    is_boosted = isinstance(model, GBTClassificationModel)
    if not (is_boosted or isinstance(model, RandomForestClassificationModel)):
        return
    if model.numClasses != 2 or model.totalNumNodes < _NODES_WORTH_ARRAYS:
        return
    node_table = (
        spark.read.parquet(f"{folder}/data").selectExpr(*_NODE_SELECT_EXPRS).toArrow()
    )
    node_table = node_table.sort_by([("tree", "ascending"), ("id", "ascending")])
    nodes = {name: node_table[name].to_numpy() for name in node_table.column_names}
    nodes_by_feature = [
        np.flatnonzero(nodes["feature"] == index) for index in range(model.numFeatures)
    ]
    cuts = [np.unique(nodes["threshold"][indices]) for indices in nodes_by_feature]
    if max(map(len, cuts)) >= MAX_BINS or (nodes["categories"] >= 0).any():
        return
    last_bin = np.full(len(node_table), MAX_BINS - 1, np.uint8)
    for indices, thresholds in zip(nodes_by_feature, cuts):
        last_bin[indices] = np.searchsorted(thresholds, nodes["threshold"][indices])
    if is_boosted:
        outputs = nodes["prediction"] * np.take(model.treeWeights, nodes["tree"])
        total_gains = None
    else:
        class_counts = np.stack([nodes["non_defaults"], nodes["defaults"]], 1)
        weight = class_counts.sum(1, keepdims=True)
        outputs = class_counts / np.where(weight > 0, weight, 1)
        total_gains = np.array(
            [
                nodes["gain"][indices] @ weight[indices, 0]
                for indices in nodes_by_feature
            ]
        )
    tree_offsets = np.flatnonzero(nodes["id"] == 0)[1:]
    columns = (np.maximum(nodes["feature"], 0), last_bin, nodes["left"], nodes["right"])
    columns_by_tree = (np.split(column, tree_offsets) for column in (*columns, outputs))
    trees, outputs = map(list, zip(*map(_renumber_breadth_first, *columns_by_tree)))
    ship_library(spark)
    flat_model = FlatModel(cuts, trees, outputs, is_boosted, total_gains)
    _flat_model_cache[model] = spark.sparkContext.broadcast(flat_model)


def _renumber_breadth_first(
    feature: np.ndarray,
    last_bin: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    own: np.ndarray,
) -> tuple[Tree, np.ndarray]:
    """Reorder a saved tree and its node outputs (``own``) breadth-first, so siblings are adjacent."""
    levels = [np.zeros(1, np.int32)]
    while len(internal_nodes := levels[-1][left[levels[-1]] >= 0]):
        levels.append(
            np.stack([left[internal_nodes], right[internal_nodes]], 1).ravel()
        )
    order = np.concatenate(levels)
    is_internal = left[order] >= 0
    left_children = np.where(
        is_internal, 2 * is_internal.cumsum() - 1, np.arange(len(order))
    ).astype(np.int32)
    return (
        Tree(feature[order], last_bin[order], left_children, len(levels) - 1),
        own[order],
    )


def get_flat_model(model: Model) -> Broadcast | None:
    """Return the cached ``FlatModel`` broadcast for ``model``, if any."""
    return _flat_model_cache.get(model)


def feature_vectors(features: Sequence[str]) -> Column:
    """Combine the feature columns into one array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate batches into blocks of at least ``BLOCK_ROWS`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= BLOCK_ROWS:
            yield pa.concat_arrays(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_arrays(buffer)


def default_probability(broadcast_model: Broadcast, features: Sequence[str]) -> Column:
    """Return the probability of class 1, using a broadcast from ``get_flat_model``."""

    @arrow_udf("double")
    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        model = broadcast_model.value
        traversals = list(map(TreeTraversal, model.trees))
        for vectors in coalesce_batches(batches):
            *_, total = model.running_totals(traversals, vectors)
            probs = (
                (1 + np.tanh(total)) / 2
                if model.is_boosted
                else total[:, 1] / total.sum(1)
            )
            yield pa.array(probs)

    return predict_probabilities(feature_vectors(features))


def staged_log_losses(
    broadcast_model: Broadcast, features: Sequence[str], df: DataFrame
) -> list[float]:
    """Return the mean log loss on ``df`` after each tree of a boosted ``FlatModel``."""

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        model = broadcast_model.value
        traversals = list(map(TreeTraversal, model.trees))
        losses = np.zeros(len(model.trees))
        num_rows = 0
        for block in coalesce_batches(batch.to_struct_array() for batch in batches):
            margin_scale = 2 - 4.0 * block.field(LABEL).to_numpy()
            num_rows = num_rows + len(block)
            for index, margins in enumerate(
                model.running_totals(traversals, block.field("values"))
            ):
                odds = np.exp(np.minimum(margin_scale * margins, _MAX_LOG_LOSS))
                losses[index] += np.log1p(odds).sum()
        tree_ids = np.arange(len(losses))
        yield pa.record_batch(
            {"tree": tree_ids, "loss": losses, "size": np.full_like(tree_ids, num_rows)}
        )

    mean_loss_df = (
        df.select(feature_vectors(features).alias("values"), LABEL)
        .mapInArrow(sum_partition_losses, "tree long, loss double, size long")
        .groupBy("tree")
        .agg(F.sum("loss") / F.sum("size"))
    )
    return [loss for _, loss in sorted(mean_loss_df.collect())]
