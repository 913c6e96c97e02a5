"""MLlib's forests and boosted trees, fitted on blocks of binned rows.

MLlib's solver visits several objects per row, tree and level, which dominates on millions of rows.
These fits follow the same method and settings on byte columns, with random draws of their own, and
end in an ordinary MLlib model.
"""

import json
import math
import time
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskmill.models.blocks import (
    build_binned_blocks,
    find_bin_edges,
    in_shared_storage,
)
from riskmill.models.boosting import RESIDUAL_UNIT, fit_boosted_trees
from riskmill.models.flat import flatten
from riskmill.models.forest import grow_forest
from riskmill.models.trees import MAX_BINS, Growth, Tree, weight_and_mean
from riskmill.operators.columns import create_small_dataframe
from riskmill.runtime import scratch_folder, run_concurrently

Ensemble = GBTClassifier | RandomForestClassifier
EnsembleModel = GBTClassificationModel | RandomForestClassificationModel

# One level of one tree is counted in a single pass, so it has to fit a task.
_MAX_DEPTH = {GBTClassifier: 8, RandomForestClassifier: 16}
# A forest's pass serves many trees, so fewer rows earn back the start of a task.
_MIN_ROWS_PER_TASK = {GBTClassifier: 200_000, RandomForestClassifier: 50_000}
_UNSUPPORTED_PARAMS = (
    "minInfoGain",
    "minWeightFractionPerNode",
    "validationIndicatorCol",
)
_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount long, gain double, leftChild int, rightChild int, featureIndex int, threshold double"
)
_NODE_DATA_SQL = (
    "struct(id, prediction, impurity, impurityStats, rawCount, gain, leftChild, rightChild,"
    " struct(featureIndex, IF(leftChild < 0, array(), array(threshold))"
    " AS leftCategoriesOrThreshold, -1 AS numCategories) AS split) AS nodeData"
)


def fits_on_blocks(classifier: ProbabilisticClassifier) -> bool:
    """Whether ``fit_on_blocks`` honours this classifier and all of its settings."""
    if type(classifier) not in _MAX_DEPTH:
        return False
    unsupported = (
        *_UNSUPPORTED_PARAMS,
        "weightCol" if type(classifier) is GBTClassifier else "impurity",
    )
    return (
        1 <= classifier.getMaxDepth() <= _MAX_DEPTH[type(classifier)]
        and classifier.getMaxBins() <= MAX_BINS
        and (type(classifier) is not GBTClassifier or classifier.getMaxIter() > 0)
        and not any(
            classifier.hasParam(name) and classifier.isSet(name) for name in unsupported
        )
    )


def group_for_joint_fit(classifiers: Sequence[Ensemble]) -> list[list[Ensemble]]:
    """The groups that can be fitted at once: boosted models with the same bins, and each forest."""
    groups = {}
    for classifier in classifiers:
        key = (
            classifier.getMaxBins()
            if isinstance(classifier, GBTClassifier)
            else classifier.uid
        )
        groups.setdefault(key, []).append(classifier)
    return list(groups.values())


def fit_on_blocks(
    group: Sequence[Ensemble], examples: DataFrame
) -> list[EnsembleModel]:
    """Fit one of the ``shared_passes`` on stored rows, whose weight follows their class, 0 or 1."""
    spark = examples.sparkSession
    classifier = group[0]
    weight = (
        col(classifier.getWeightCol()) if classifier.isSet("weightCol") else lit(1.0)
    )
    rows = examples.select(
        vector_to_array(col(classifier.getFeaturesCol())).alias("values"),
        col(classifier.getLabelCol()).cast("tinyint").alias("label"),
        weight.alias("weight"),
    )
    count, *class_weights = rows.selectExpr(
        "count(*)",
        *(f"nvl(max(weight) FILTER (WHERE label = {label}), 1)" for label in (0, 1)),
    ).first()
    cuts = find_bin_edges(rows, count, classifier.getMaxBins())
    blocks = build_binned_blocks(
        rows, count, cuts, _MIN_ROWS_PER_TASK[type(classifier)]
    )
    subsets = [_features_per_split(member, len(cuts)) for member in group]
    if isinstance(classifier, GBTClassifier):
        fitted = zip(group, fit_boosted_trees(spark, blocks, group, subsets))
        return run_concurrently(
            spark, *(partial(_as_model, spark, *fit, cuts) for fit in fitted)
        )
    with in_shared_storage(spark, blocks):
        grown = grow_forest(blocks, classifier, len(cuts), *subsets, class_weights)
    return [_as_model(spark, classifier, grown, cuts, class_weights)]


def _features_per_split(classifier: Ensemble, width: int) -> int:
    strategy = classifier.getFeatureSubsetStrategy().lower()
    if strategy == "auto":
        is_forest = (
            isinstance(classifier, RandomForestClassifier)
            and classifier.getNumTrees() > 1
        )
        strategy = "sqrt" if is_forest else "all"
    if strategy.isdigit():
        return min(int(strategy), width)
    named = {
        "all": width,
        "sqrt": width**0.5,
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    return max(
        math.ceil(named[strategy] if strategy in named else float(strategy) * width), 1
    )


def _as_model(
    spark: SparkSession,
    classifier: Ensemble,
    grown: list[Growth],
    cuts: list[np.ndarray],
    class_weights: tuple[float, float] | None = None,
) -> EnsembleModel:
    """Write the trees as a saved MLlib model and load that, the one public way to build it."""
    if isinstance(classifier, GBTClassifier):
        kind = GBTClassificationModel
        tree_kind = "regression.DecisionTreeRegressionModel"
        weights = [1.0] + [classifier.getStepSize()] * (len(grown) - 1)
    else:
        kind = RandomForestClassificationModel
        tree_kind, weights = "classification.DecisionTreeClassificationModel", [
            1.0
        ] * len(grown)
    settings = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    given = {name: value for name, value in settings.items() if classifier.isSet(name)}
    sizes = {"numFeatures": len(cuts), "numClasses": 2, "numTrees": len(grown)}

    def metadata(name: str, given: dict, defaults: dict) -> str:
        origin = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
        identity = {"class": f"org.apache.spark.ml.{name}", "uid": classifier.uid}
        parameters = {"paramMap": given, "defaultParamMap": defaults}
        return json.dumps({**identity, **origin, **sizes, **parameters})

    whole = [(metadata(f"classification.{kind.__name__}", given, settings),)]
    single = metadata(
        tree_kind, {name: settings[name] for name in ("maxDepth", "maxBins")}, {}
    )
    trees = [(index, single, weight) for index, weight in enumerate(weights)]
    thresholds = np.array(
        [np.pad(borders, (0, MAX_BINS - len(borders))) for borders in cuts]
    )
    shared = spark.sparkContext.broadcast(grown)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield _build_node_batch(
                    index, shared.value[index], thresholds, class_weights
                )

    nodes = (
        spark.range(len(grown))
        .mapInArrow(describe, _NODE_SCHEMA)
        .selectExpr("treeID", _NODE_DATA_SQL)
    )
    writers = {
        "metadata": create_small_dataframe(spark, whole, "value string")
        .coalesce(1)
        .write.text,
        "treesMetadata": create_small_dataframe(
            spark, trees, "_1 int, _2 string, _3 double"
        ).write.parquet,
        "data": nodes.write.parquet,
    }
    with scratch_folder(spark) as folder:
        run_concurrently(
            spark, *(partial(writers[part], f"{folder}/{part}") for part in writers)
        )
        shared.destroy()
        model = kind.load(folder)
        flatten(spark, model, folder)
        return model


def _build_node_batch(
    index: int,
    growth: Growth,
    thresholds: np.ndarray,
    class_weights: tuple[float, float] | None,
) -> pa.RecordBatch:
    """A tree's nodes in MLlib's terms: classes if it has ``class_weights``, else residuals."""
    tree, (rows, targets) = growth.tree, growth.totals.T
    if class_weights:
        stats = np.stack([rows - targets, targets], 1) * class_weights
        share = weight_and_mean(growth.totals, class_weights)[1]
        prediction = 1.0 * stats.argmax(1)
        impurity = 2 * share * (1 - share)
        gain = 2 * growth.gain
    else:
        # No split, score or importance needs the sum of squares, so it is not counted.
        impurity = np.full(len(rows), np.nan)
        stats = np.stack([rows, targets * RESIDUAL_UNIT, impurity], 1)
        prediction = weight_and_mean(growth.totals)[1] * RESIDUAL_UNIT
        gain = growth.gain * RESIDUAL_UNIT**2
    is_leaf, kept = _prune_tree(tree, prediction)
    ids = np.zeros(len(rows) + 1, np.int32)
    ids[kept] = np.arange(len(kept))
    columns = {
        "treeID": np.full(len(rows), index, np.int32),
        "id": ids[:-1],
        "prediction": prediction,
        "impurity": impurity,
        "impurityStats": stats.tolist(),
        "rawCount": rows,
        "gain": np.where(is_leaf, -1, gain),
        "leftChild": np.where(is_leaf, -1, ids[tree.left]),
        "rightChild": np.where(is_leaf, -1, ids[tree.left + 1]),
        "featureIndex": np.where(is_leaf, -1, tree.feature),
        "threshold": thresholds[tree.feature, tree.last_bin],
    }
    return pa.record_batch(columns).take(kept)


def _prune_tree(tree: Tree, prediction: np.ndarray) -> tuple[list[bool], list[int]]:
    """Merge sibling leaves that predict alike, as MLlib does: the leaves, and the kept nodes."""
    is_leaf = tree.is_leaf.tolist()
    lefts = tree.left.tolist()
    predicted = prediction.tolist()
    for node, left in reversed(list(enumerate(lefts))):
        if not is_leaf[node] and is_leaf[left] and is_leaf[left + 1]:
            is_leaf[node] = predicted[left] == predicted[left + 1]
    kept, waiting = [], [0]
    while waiting:
        kept.append(node := waiting.pop())
        if not is_leaf[node]:
            waiting += [lefts[node] + 1, lefts[node]]
    return is_leaf, kept
