"""Fit candidates as MLlib models and score data with them."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from riskmill.models.candidates import Candidate
from riskmill.models.ensembles import fit_on_blocks, fits_on_blocks, group_for_joint_fit
from riskmill.models.flat import default_probability, get_flat_model
from riskmill.operators.splitting import (
    DRAW,
    balanced_weights,
    class_sizes,
    sample_rows,
)
from riskmill.runtime import checkpoint, run_concurrently
from riskmill.schema import LABEL, quoted

TASKS_SETTING = "spark.riskmill.fit.tasks"
MAX_ROWS_SETTING = "spark.riskmill.fit.maxRows"
BLOCKS_SETTING = "spark.riskmill.fit.blocksFromRows"

_FEATURES_COL = "_features"
_WEIGHT_COL = "_weight"
_PROBABILITY_COL = "_probabilities"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Each tree level is a Spark stage, and task startup costs about as much as processing this many rows.
_TASK_COST_IN_ROWS = 2500
_MAX_ROWS_PER_TASK = 500_000
# Python tasks start more slowly than MLlib tasks, and small fits do not amortize that overhead.
_MIN_ROWS_FOR_BLOCKS = 100_000


class TrainingExamples(NamedTuple):
    """Training rows prepared for MLlib, and the assembler that builds their feature vectors."""

    rows: DataFrame
    assembler: VectorAssembler


def require_learnable(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if either class is absent or any feature is entirely null."""
    defaults, non_defaults, *non_null_counts = df.selectExpr(
        f"count_if({LABEL} = 1)",
        f"count_if({LABEL} = 0)",
        *(f"count({quoted(name)})" for name in features),
    ).first()
    if not (defaults and non_defaults):
        raise ValueError(
            f"Cannot train on a single class: {defaults} defaults, {non_defaults} non-defaults"
        )
    raise_on_all_null_features(
        [name for name, count in zip(features, non_null_counts) if not count]
    )


def raise_on_all_null_features(features: Sequence[str]) -> None:
    """Raise ``ValueError`` listing the given all-null features, if there are any."""
    if features:
        raise ValueError(
            f"Cannot train with wholly missing feature(s): {', '.join(features)}"
        )


def prepare_examples(train_df: DataFrame, features: Sequence[str]) -> TrainingExamples:
    """Assemble and checkpoint feature vectors, partitioned and sorted by the ``DRAW`` column.

    MLlib samples by partition and row position, so a layout that depends only on the data gives
    each tree the same sample on any cluster, even after an executor failure.

    Two session settings, both unset by default, tune very large fits: ``TASKS_SETTING`` sets the
    number of partitions, and ``MAX_ROWS_SETTING`` caps the row count by uniform sampling.
    """
    conf = train_df.sparkSession.conf
    if max_rows := conf.get(MAX_ROWS_SETTING, None):
        train_df = sample_rows(train_df, int(max_rows))
    class_counts = class_sizes(train_df)
    num_partitions = int(
        conf.get(TASKS_SETTING, None) or task_count(sum(class_counts.values()))
    )
    weights = balanced_weights(class_counts)
    assembler = VectorAssembler(inputCols=list(features), outputCol=_FEATURES_COL)
    sorted_df = train_df.repartition(num_partitions, DRAW).sortWithinPartitions(DRAW)
    examples_df = assembler.transform(sorted_df).select(
        col(_FEATURES_COL).alias(
            _FEATURES_COL, metadata={"ml_attr": {"num_attrs": len(features)}}
        ),
        col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_LABEL_METADATA),
        get(lit([weights.get(label, 0.0) for label in class_counts]), col(LABEL)).alias(
            _WEIGHT_COL
        ),
    )
    return TrainingExamples(checkpoint(examples_df), assembler)


def task_count(num_rows: int) -> int:
    """Return a task count that balances work per task against task startup overhead.

    The count is a power of two unless more tasks are needed to stay within ``_MAX_ROWS_PER_TASK``.
    """
    optimal_tasks = math.sqrt(max(num_rows, 1) / _TASK_COST_IN_ROWS)
    return max(
        2 ** max(round(math.log2(optimal_tasks)), 1),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )


def fit(candidate: Candidate, examples: TrainingExamples) -> PipelineModel:
    """Train one candidate and return a pipeline of the feature assembler and the classifier."""
    return fit_all([candidate], examples)[0]


def fit_all(
    candidates: Sequence[Candidate], examples: TrainingExamples
) -> list[PipelineModel]:
    """Train the candidates concurrently, with the same results as training them separately.

    Once the row count reaches ``BLOCKS_SETTING``, forests and boosted trees are trained on binned
    blocks, where the boosted models share passes over the data.
    """
    train_df = examples.rows
    spark = examples.rows.sparkSession
    classifiers = [
        candidate.classifier(
            featuresCol=_FEATURES_COL,
            labelCol=LABEL,
            **({"weightCol": _WEIGHT_COL} if candidate.balanced else {}),
            **candidate.settings,
        )
        for candidate in candidates
    ]
    min_rows = int(spark.conf.get(BLOCKS_SETTING, None) or _MIN_ROWS_FOR_BLOCKS)
    is_large = train_df.count() >= max(min_rows, 1)
    block_classifiers = [clf for clf in classifiers if is_large and fits_on_blocks(clf)]
    mllib_classifiers = [clf for clf in classifiers if clf not in block_classifiers]
    groups = group_for_joint_fit(block_classifiers)
    fitted = run_concurrently(
        spark,
        *(partial(clf.fit, train_df) for clf in mllib_classifiers),
        *(partial(fit_on_blocks, group, train_df) for group in groups),
    )
    models = dict(
        zip(
            chain(mllib_classifiers, *groups),
            chain(fitted[: len(mllib_classifiers)], *fitted[len(mllib_classifiers) :]),
        )
    )
    for model in models.values():
        # Each output column traverses all trees again, so only output the probabilities.
        model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(
            _PROBABILITY_COL
        )
    return [PipelineModel([examples.assembler, models[clf]]) for clf in classifiers]


def predict(model: PipelineModel, df: DataFrame, output_col: str = "prob") -> DataFrame:
    """Add the probability of default as ``output_col``."""
    assembler, classifier = model.stages
    if broadcast_model := get_flat_model(classifier):
        return df.withColumn(
            output_col, default_probability(broadcast_model, assembler.getInputCols())
        )
    scored_df = model.transform(df).withColumn(
        output_col, vector_to_array(col(_PROBABILITY_COL))[1]
    )
    return scored_df.drop(_FEATURES_COL, _PROBABILITY_COL)
