"""End-to-end pipeline: clean, train, select a model, score and report."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from riskmill.functions import risk
from riskmill.models.candidates import CANDIDATES, Candidate
from riskmill.models.explain import feature_importances
from riskmill.models.selection import SelectionResult, select_model
from riskmill.operators import decisions, metrics
from riskmill.operators.master import build_master
from riskmill.operators.splitting import class_sizes
from riskmill.plans.cleaning import exported_features
from riskmill.plans.scoring import score_and_export_batch
from riskmill.runtime import resolve_output_folder, run_concurrently
from riskmill.schema import BATCH, CUSTOMER, LABEL, MODEL, SCORING_BATCH, TRAINING_BATCH
from riskmill.sources.exports import write_csv, write_table
from riskmill.sources.tables import read_sources


def train_score_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Run the full pipeline with a shared master, split and selected model; return a summary row.

    Writes the ``master`` and ``features`` CSVs for both batches, the ``bundle`` with its
    ``metrics`` and ``test_scores``, the ``predictions`` and ``decisions``, the ``reports``
    folder and finally the ``summary``. Every step overwrites its own output, so an interrupted
    run can be recovered by rerunning it.
    """
    folder = resolve_output_folder(spark, output_dir, "train_score_report_run")
    master = build_master(read_sources(spark, data_dir, TRAINING_BATCH, SCORING_BATCH))
    master = write_table(master, f"{folder}/master_table", partition_by=BATCH)
    training_df, scoring_df = (
        master.filter(col(BATCH) == batch) for batch in (TRAINING_BATCH, SCORING_BATCH)
    )
    selection, *_ = run_concurrently(
        spark,
        partial(select_model, training_df, candidates),
        partial(write_csv, master, f"{folder}/master", BATCH),
        partial(write_csv, exported_features(master), f"{folder}/features", BATCH),
    )
    decisions_df, _ = run_concurrently(
        spark,
        partial(_decide_and_report, selection, scoring_df, folder),
        partial(selection.save, folder),
    )
    return write_table(
        _build_summary(training_df.count(), selection, decisions_df),
        f"{folder}/summary",
    )


def _decide_and_report(
    selection: SelectionResult, new: DataFrame, folder: str
) -> DataFrame:
    spark, bundle = new.sparkSession, selection.bundle
    decisions_df = score_and_export_batch(
        bundle, new.select(CUSTOMER, *bundle.recipe.inputs), folder
    )
    decisions_df = decisions_df.withColumn(MODEL, lit(bundle.model_name))
    run_concurrently(
        spark,
        *(
            partial(_write_report, report, f"{folder}/reports/{name}")
            for name, report in _reports(spark, selection, decisions_df).items()
        ),
    )
    return decisions_df


def _reports(
    spark: SparkSession, selection: SelectionResult, decided: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a function that builds the data for its model review chart."""
    best_model_scores = selection.test_scores.filter(
        col(MODEL) == selection.bundle.model_name
    )
    predictions = decided.withColumnRenamed("predicted_default", LABEL)
    populations = (selection.data.train, selection.data.test, predictions)
    return {
        "importances": lambda: feature_importances(spark, selection.bundle),
        "roc_points": lambda: metrics.roc_curve(selection.test_scores),
        "auc_by_model": lambda: selection.bundle.metrics.select(
            MODEL, "roc_auc", "is_best"
        ),
        "confusion_matrix": lambda: metrics.confusion_matrix(best_model_scores),
        "histogram": lambda: decisions.probability_histogram(decided),
        "bands": lambda: decisions.band_distribution(decided).drop("recommendation"),
        "recommendations": lambda: decisions.band_distribution(decided).drop(
            "risk_category"
        ),
        "first_scores": lambda: decisions.probability_profile(decided),
        "first_decisions": lambda: decisions.decision_preview(decided),
        "forecast": lambda: decisions.prediction_summary(decided),
        "default_rates": lambda: metrics.default_rates(
            spark, *map(class_sizes, populations)
        ),
    }


def _write_report(report: Callable[[], DataFrame], folder: str) -> None:
    write_csv(report(), folder)


def _build_summary(
    master_rows: int, selection: SelectionResult, decided: DataFrame
) -> DataFrame:
    best_metrics = selection.bundle.metrics.filter("is_best").first()
    return decided.agg(
        lit(master_rows).cast("bigint").alias("master_rows"),
        lit(best_metrics.train_rows).cast("bigint").alias("train_rows"),
        lit(best_metrics.test_rows).cast("bigint").alias("test_rows"),
        count("*").alias("scored_rows"),
        lit(best_metrics.model_name).alias("best_model"),
        lit(best_metrics.roc_auc).cast("double").alias("roc_auc"),
        count_if(col("predicted_default") == 1).alias("predicted_defaults"),
        avg("prob").alias("mean_prob"),
        *(
            count_if(col("risk_category") == band.category).alias(band.column_name)
            for band in risk.BANDS
        ),
    )
