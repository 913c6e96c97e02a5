"""Lending decisions and performance metrics for deployed scorecards.

Reports use the latest logged score per customer and scorecard. Evaluation is limited to scores
that are valid probabilities and belong to labeled customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from riskmill.operators import decisions, metrics
from riskmill.operators.calibration import calibrate
from riskmill.operators.score_log import get_latest_scores, get_labeled_scores
from riskmill.runtime import checkpoint, resolve_output_folder
from riskmill.schema import APPLICATIONS, MODEL
from riskmill.sources.exports import export_decisions, write_csv
from riskmill.sources.tables import read_score_log, read_source

AUC_TOLERANCE = 0.002


def lending_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each latest score's decision; export ``predictions`` and ``decisions`` per model."""
    folder = resolve_output_folder(spark, output_dir, "lending_decisions")
    return export_decisions(_read_latest_scores(spark, data_dir), folder, per=MODEL)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, predicted defaults and mean probability per scorecard."""
    return decisions.prediction_summary(_read_latest_scores(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by scorecard, risk band and recommendation, including empty bands."""
    return decisions.band_distribution(_read_latest_scores(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorecard's probabilities in 50 equal-width bins over their observed range."""
    return decisions.probability_histogram(_read_latest_scores(spark, data_dir))


def decision_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorecard's first ten decisions by customer ID."""
    return decisions.decision_preview(_read_latest_scores(spark, data_dir))


def probability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take each scorecard's first 100 customers by ID and rank them by probability."""
    return decisions.probability_profile(_read_latest_scores(spark, data_dir))


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each scorecard, flag the best ROC-AUC and write the report to ``metrics``."""
    report = metrics.classification_metrics(_read_labeled_scores(spark, data_dir))
    report = checkpoint(
        report.drop("defaults").withColumnRenamed("row_count", "customers")
    )
    report = metrics.mark_best(report, metrics.best_model(report, "roc_auc"))
    write_csv(
        report,
        f"{resolve_output_folder(spark, output_dir, 'model_comparison')}/metrics",
    )
    return report


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each scorecard's ROC curve."""
    return metrics.roc_curve(_read_labeled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by predicted and actual default label for each scorecard."""
    return metrics.confusion_matrix(_read_labeled_scores(spark, data_dir))


def risk_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk band's observed default rate with its mean predicted probability."""
    return metrics.band_backtest(_read_labeled_scores(spark, data_dir))


def approval_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals and defaults among approved customers at each approval cutoff."""
    return metrics.cutoff_sweep(_read_labeled_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration so that policy cutoffs represent the same risk across scorecards."""
    return calibrate(_read_labeled_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per scorecard and scoring month, to within ``AUC_TOLERANCE``."""
    month = trunc(col("scored_at").cast("date"), "month")
    scores = _read_labeled_scores(spark, data_dir).withColumn("score_month", month)
    return metrics.estimate_roc_auc(scores, [MODEL, "score_month"], AUC_TOLERANCE)


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_scores(read_score_log(spark, data_dir))


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_source(spark, data_dir, APPLICATIONS)
    return get_labeled_scores(read_score_log(spark, data_dir), applications)
