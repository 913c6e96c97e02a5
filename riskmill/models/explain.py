"""Model explainability: feature importances, coefficients, loss curves and score reasons."""

from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number

from riskmill.models.bundle import ModelBundle
from riskmill.models.fitting import predict
from riskmill.models.flat import get_flat_model, staged_log_losses
from riskmill.models.recipe import TrainingData
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.scaling import Scaler
from riskmill.runtime import resolve_output_folder, run_concurrently
from riskmill.schema import CUSTOMER, MODEL, literal, quoted


def rank_importances(model: PipelineModel, scaler: Scaler) -> list[tuple[str, float]]:
    """Return (feature, importance) pairs, sorted by descending importance and then by name.

    For tree models, importance is the feature's share of the total split gain. For linear models,
    it is the feature's share of the absolute standardized coefficients.
    """
    assembler, classifier = model.stages
    features = assembler.getInputCols()
    if hasattr(classifier, "coefficients"):
        scales = [scaler.scales[name] for name in features]
        weights = abs(classifier.coefficients.toArray()) * scales
    elif isinstance(classifier, RandomForestClassificationModel):
        weights = _total_gain_by_feature(classifier)
    else:
        weights = classifier.featureImportances.toArray()
    importances = (weights / (weights.sum() or 1)).tolist()
    return sorted(zip(features, importances), key=lambda pair: (-pair[1], pair[0]))


def feature_importances(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """Return the selected model's feature importances, with the rank in ``place``."""
    ranked = rank_importances(bundle.model, bundle.scaler)
    rows = (
        (rank, *pair, bundle.model_name) for rank, pair in enumerate(ranked, start=1)
    )
    return create_small_dataframe(
        spark, rows, f"place int, feature string, importance double, {MODEL} string"
    )


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a linear model's intercept and feature coefficients."""
    assembler, linear_model = model.stages
    terms = zip(assembler.getInputCols(), linear_model.coefficients.toArray().tolist())
    rows = [("intercept", linear_model.intercept), *terms]
    return create_small_dataframe(spark, rows, "term string, coefficient double")


def loss_curve(model: PipelineModel, data: TrainingData) -> DataFrame:
    """Return the train and test log loss after each boosting round."""
    assembler, gbt_model = model.stages
    spark = data.matrix.sparkSession

    def compute_losses(split_df: DataFrame) -> list[float]:
        if broadcast_model := get_flat_model(gbt_model):
            return staged_log_losses(
                broadcast_model, assembler.getInputCols(), split_df
            )
        # MLlib's boosting loss is twice the log loss.
        return [
            loss / 2
            for loss in gbt_model.evaluateEachIteration(assembler.transform(split_df))
        ]

    train_losses, test_losses = run_concurrently(
        spark, partial(compute_losses, data.train), partial(compute_losses, data.test)
    )
    best_index = test_losses.index(min(test_losses))
    rows = (
        (i + 1, train_losses[i], test_losses[i], i == best_index)
        for i in range(len(test_losses))
    )
    schema = "boosting_round int, train_loss double, test_loss double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def score_reasons(
    bundle: ModelBundle, applicants_df: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` features that increase each applicant's default probability.

    ``applicants_df`` has one scored row per customer. Each row is rescored once per feature, with
    that feature set to its typical value; the drop in probability is its ``prob_increase``.
    Features with no positive increase are dropped, except for each applicant's top-ranked one.
    """
    variants_sql = ", ".join(
        f"struct({literal(name)} AS feature, double({quoted(name)}) AS feature_value,"
        f" {literal(value)} AS typical_value)"
        for name, value in bundle.typical.items()
    )
    # Features already at their typical value have no effect, so only the first can be in the output.
    is_typical = "v.feature_value <=> v.typical_value"
    atypical_sql = f"filter(_variants, v -> NOT {is_typical})"
    first_typical_sql = f"array_min(filter(_variants, v -> {is_typical}))"
    explode_sql = (
        f"inline(array_compact(array_append({atypical_sql}, {first_typical_sql})))"
    )
    variants_df = applicants_df.selectExpr("*", f"array({variants_sql}) AS _variants")
    perturbed_df = variants_df.selectExpr("*", explode_sql).selectExpr(
        CUSTOMER,
        "prob",
        "feature",
        "feature_value",
        "typical_value",
        *(
            f"IF(feature = {literal(name)}, typical_value, {quoted(name)}) AS {quoted(name)}"
            for name in bundle.typical
        ),
    )
    rank_window = Window.partitionBy(CUSTOMER).orderBy(desc("prob_increase"), "feature")
    return (
        predict(bundle.model, perturbed_df, "prob_if_typical")
        .withColumn("prob_increase", col("prob") - col("prob_if_typical"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {count} AND (place = 1 OR prob_increase > 0)")
        .select(
            CUSTOMER,
            "prob",
            "place",
            "feature",
            "feature_value",
            "typical_value",
            "prob_increase",
        )
    )


def _total_gain_by_feature(forest: RandomForestClassificationModel) -> np.ndarray:
    """Sum gain times node weight by feature. Unlike MLlib, this does not normalize per tree."""
    if broadcast_model := get_flat_model(forest):
        return broadcast_model.value.improvements
    spark = SparkSession.active()
    folder = resolve_output_folder(spark, None, "forest")
    forest.save(folder)
    splits_df = (
        spark.read.parquet(f"{folder}/data")
        .select("nodeData.*")
        .filter("leftChild >= 0")
    )
    total_gain = expr(
        "sum(gain * aggregate(impurityStats, 0D, (sum, weight) -> sum + weight))"
    )
    gain_by_feature = dict(
        splits_df.groupBy("split.featureIndex").agg(total_gain).collect()
    )
    return np.array(
        [gain_by_feature.get(index, 0.0) for index in range(forest.numFeatures)]
    )
