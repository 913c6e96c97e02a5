"""Train and compare default prediction models on historical applications and select the best.

Jobs that accept ``bundle_dir`` report on the model saved there instead of training a new one.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, zeroifnull

from riskmill.functions.risk import predicted_default
from riskmill.models import explain
from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import (
    CANDIDATES,
    COLUMN_SAMPLED_BOOSTING,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
)
from riskmill.models.fitting import fit, prepare_examples, predict
from riskmill.models.recipe import TrainingData, prepare_training
from riskmill.models.selection import SelectionResult, out_of_fold_scores, select_model
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.metrics import best_model, mark_best, roc_auc
from riskmill.operators.scaling import Scaler
from riskmill.operators.splitting import SPLIT
from riskmill.plans.features import training_master
from riskmill.runtime import checkpoint, resolve_output_folder, run_concurrently
from riskmill.schema import CUSTOMER, LABEL, MODEL
from riskmill.sources.exports import write_csv, write_json, write_table
from riskmill.sources.publishing import publish

TOP_FEATURES = 15


def train_and_store(
    spark: SparkSession, data_dir: str, folder: str, candidates: Sequence[Candidate]
) -> SelectionResult:
    """Select a model on historical applications and save its bundle, metrics and test scores."""
    selection = select_model(training_master(spark, data_dir), candidates)
    selection.save(folder)
    return selection


def load_or_train_bundle(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    bundle_dir: str | None,
    candidates: Sequence[Candidate],
) -> ModelBundle:
    """Load the bundle from ``bundle_dir`` if given, otherwise train and save one in ``folder``."""
    if bundle_dir is None:
        return train_and_store(spark, data_dir, folder, candidates).bundle
    return ModelBundle.load(spark, bundle_dir)


def kept_or_trained(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    bundle_dir: str | None,
    candidates: Sequence[Candidate],
) -> ModelBundle:
    """Like ``load_or_train_bundle``, but reuse a bundle already saved in ``folder``."""
    if bundle_dir is None:
        bundle_dir = f"{folder}/bundle"
        if not ModelBundle.finished_versions(spark, bundle_dir):
            train_and_store(spark, data_dir, folder, candidates)
    return ModelBundle.load(spark, bundle_dir)


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Compare the candidates on the holdout set and save the best as ``bundle``."""
    folder = resolve_output_folder(spark, output_dir, "train_and_select")
    return train_and_store(spark, data_dir, folder, candidates).bundle.metrics


def top_feature_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Return the selected model's top features and write the full ranking to ``importances``."""
    folder = resolve_output_folder(spark, output_dir, "top_feature_importances")
    bundle = load_or_train_bundle(spark, data_dir, folder, bundle_dir, candidates)
    importances = explain.feature_importances(spark, bundle)
    write_csv(importances, f"{folder}/importances")
    return importances.filter(col("place") <= TOP_FEATURES)


def cross_validated_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Each candidate's ROC-AUC per fold of customers. Writes the ``out_of_fold_scores``."""
    folder = resolve_output_folder(spark, output_dir, "cross_validated_comparison")
    scores = out_of_fold_scores(training_master(spark, data_dir), candidates, folds)
    scores = write_table(scores, f"{folder}/out_of_fold_scores")
    model_names = [candidate.name for candidate in candidates]
    model_folds = ((name, fold) for name in model_names for fold in range(1, folds + 1))
    report = checkpoint(
        create_small_dataframe(spark, model_folds, f"{MODEL} string, fold int")
        .join(roc_auc(scores, [MODEL, "fold"]), [MODEL, "fold"], "left")
        .select(
            MODEL,
            "fold",
            zeroifnull("row_count").alias("test_rows"),
            zeroifnull("defaults").alias("test_defaults"),
            "roc_auc",
            avg("roc_auc").over(Window.partitionBy(MODEL)).alias("mean_auc"),
        )
    )
    return mark_best(
        report, best_model(report, "mean_auc", model_names) or model_names[0]
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the class-balanced random forest, and score the train and test splits."""
    return train_candidate(spark, data_dir, output_dir, RANDOM_FOREST)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the gradient-boosted trees, and score the train and test splits."""
    return train_candidate(spark, data_dir, output_dir, GRADIENT_BOOSTING)


def train_column_sampled_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the deeper, column-sampled boosted trees, and score both splits."""
    return train_candidate(spark, data_dir, output_dir, COLUMN_SAMPLED_BOOSTING)


def train_candidate(
    spark: SparkSession, data_dir: str, output_dir: str | None, candidate: Candidate
) -> DataFrame:
    """Fit one candidate on the unscaled train split; save the model and scores for both splits."""
    data = _load_training_data(spark, data_dir)
    model = fit(candidate, prepare_examples(data.train, data.recipe.features))
    return _store_and_score(
        model, data, resolve_output_folder(spark, output_dir, "train_candidate")
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the linear baseline on standardized features, and score the train and test splits.

    Saves the model, its ``scaler`` and a human-readable ``coefficients`` report.
    """
    folder = resolve_output_folder(spark, output_dir, "train_logistic_regression")
    data = _load_training_data(spark, data_dir)
    scaler = Scaler.fit(data.train, data.recipe.features)
    scaled = TrainingData(scaler.transform(data.matrix), data.recipe)
    model = fit(
        LOGISTIC_REGRESSION, prepare_examples(scaled.train, scaled.recipe.features)
    )
    write_json(spark, asdict(scaler), f"{folder}/scaler")
    write_csv(explain.coefficients(spark, model), f"{folder}/coefficients")
    return _store_and_score(model, scaled, folder)


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, candidate: Candidate = COLUMN_SAMPLED_BOOSTING
) -> DataFrame:
    """Return train and test log loss per boosting iteration to show where overfitting starts."""
    data = _load_training_data(spark, data_dir)
    return explain.loss_curve(
        fit(candidate, prepare_examples(data.train, data.recipe.features)), data
    )


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    data = prepare_training(training_master(spark, data_dir))
    data.require_learnable()
    return data


def _store_and_score(
    model: PipelineModel, data: TrainingData, folder: str
) -> DataFrame:
    scores = predict(model, data.matrix).select(
        CUSTOMER,
        LABEL,
        SPLIT,
        "prob",
        predicted_default(col("prob")).alias("predicted_default"),
    )
    stored_scores, *_ = run_concurrently(
        scores.sparkSession,
        lambda: write_table(scores, f"{folder}/scores"),
        lambda: publish(scores.sparkSession, f"{folder}/model", model.save),
        lambda: data.recipe.save(folder),
    )
    return stored_scores
