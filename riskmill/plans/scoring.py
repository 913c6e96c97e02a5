"""Jobs that score applicants with the selected model.

Jobs that accept ``bundle_dir`` load the model saved there. If it is omitted, they first train and
save a model, as ``train_and_select`` does.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from riskmill.functions import risk
from riskmill.models import explain
from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import CANDIDATES, LINEAR_AND_TREE_CANDIDATES, Candidate
from riskmill.models.fitting import predict
from riskmill.models.recipe import EXTENDED_FEATURES, FeatureSpec
from riskmill.models.selection import select_model
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.decisions import band_distribution, add_decisions
from riskmill.operators.encoding import UNSEEN_CODE, encoded_name
from riskmill.operators.master import is_labeled
from riskmill.plans.features import scoring_master, training_master
from riskmill.plans.training import TOP_FEATURES, load_or_train_bundle, train_and_store
from riskmill.runtime import checkpoint, resolve_output_folder
from riskmill.schema import CUSTOMER, LABEL, MODEL, quoted
from riskmill.sources.exports import export_decisions, write_csv, write_table


def score_and_decide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Score all new applicants and export the ``predictions`` and ``decisions``."""
    folder = resolve_output_folder(spark, output_dir, "score_and_decide")
    bundle = load_or_train_bundle(spark, data_dir, folder, bundle_dir, candidates)
    return score_and_export_batch(
        bundle, scoring_master(spark, data_dir, bundle.recipe.inputs), folder
    )


def score_and_export_batch(
    bundle: ModelBundle, master: DataFrame, folder: str
) -> DataFrame:
    """Score master rows, imputing with their own batch's medians, and export the decisions."""
    scored = bundle.score_batch(master)
    scores = checkpoint(scored.select(col(CUSTOMER).alias("customer_id"), "prob"))
    return export_decisions(scores, folder)


def score_from_saved_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Score each new applicant using only the saved bundle, independently of the rest of the batch.

    ``filled_features`` and ``unseen_categories`` count each row's imputed values and categories
    not seen in training.
    """
    if bundle_dir is None:
        folder = resolve_output_folder(spark, output_dir, "score_from_saved_bundle")
        train_and_store(spark, data_dir, folder, candidates)
        bundle_dir = f"{folder}/bundle"
    bundle = ModelBundle.load(spark, bundle_dir)
    master = scoring_master(spark, data_dir, bundle.recipe.inputs, fill_medians=False)
    master = bundle.recipe.with_ratios(master)
    null_flags = [f"int({quoted(name)} IS NULL)" for name in bundle.recipe.medians]
    unseen_flags = [
        f"int({encoded_name(name)} = {UNSEEN_CODE})"
        for name in bundle.recipe.categories
    ]
    with_null_counts = master.withColumn(
        "filled_features", expr(" + ".join(["0", *null_flags]))
    )
    return bundle.score(with_null_counts).select(
        col(CUSTOMER).alias("customer_id"),
        "filled_features",
        expr(" + ".join(["0", *unseen_flags])).alias("unseen_categories"),
        "prob",
        risk.predicted_default(col("prob")).alias("predicted_default"),
    )


def score_labeled_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Score the labeled portfolio and return predicted and actual defaults by risk band.

    Writes the scores to ``scores``, and model metrics, top features and bands under ``report``.
    """
    folder = resolve_output_folder(spark, output_dir, "score_labeled_portfolio")
    if bundle_dir is None:
        selection = train_and_store(spark, data_dir, folder, candidates)
        bundle = selection.bundle
        scored = predict(selection.bundle.model, selection.data.matrix)
    else:
        bundle = ModelBundle.load(spark, bundle_dir)
        master = training_master(spark, data_dir, bundle.recipe.inputs)
        scored = bundle.score(master.filter(is_labeled()))
    scores = write_table(scored.select(CUSTOMER, LABEL, "prob"), f"{folder}/scores")
    bands = band_distribution(
        scores,
        by=(),
        predicted_defaults=F.sum(risk.predicted_default(col("prob"))),
        actual_defaults=F.sum(LABEL),
    )
    bands = checkpoint(
        bands.drop("recommendation").withColumnRenamed("customers", "row_count")
    )
    importances = explain.feature_importances(spark, bundle)
    write_csv(bundle.metrics, f"{folder}/report/metrics")
    write_csv(
        importances.filter(col("place") <= TOP_FEATURES),
        f"{folder}/report/top_features",
    )
    write_csv(bands, f"{folder}/report/bands")
    return bands


def train_with_chosen_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSpec = EXTENDED_FEATURES,
    candidates: Sequence[Candidate] = LINEAR_AND_TREE_CANDIDATES,
) -> DataFrame:
    """Select and save a model on the given features, then reload it to score new applicants.

    Writes the outputs of ``train_and_select`` and ``score_and_decide``, plus the best model's
    ``importances``. Returns each candidate's metrics with its ``top_feature``.
    """
    folder = resolve_output_folder(spark, output_dir, "train_with_chosen_features")
    master = training_master(spark, data_dir, features.inputs)
    selection = select_model(master, candidates, features)
    selection.save(folder)
    write_csv(
        explain.feature_importances(spark, selection.bundle), f"{folder}/importances"
    )
    score_and_decide(spark, data_dir, folder, f"{folder}/bundle")
    rankings = {
        name: explain.rank_importances(model, selection.bundle.scaler)
        for name, model in selection.models.items()
    }
    rows = ((name, len(ranking), ranking[0][0]) for name, ranking in rankings.items())
    feature_summary = create_small_dataframe(
        spark, rows, f"{MODEL} string, feature_count int, top_feature string"
    )
    metrics = selection.bundle.metrics
    output_columns = [
        MODEL,
        "feature_count",
        *metrics.drop(MODEL).columns,
        "top_feature",
    ]
    return metrics.join(feature_summary, MODEL).select(*output_columns)


def decision_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    reasons: int = 4,
) -> DataFrame:
    """Return the top risk-increasing features for each new applicant who is not auto-approved.

    For applicants with multiple master rows, the row with the highest probability is used.
    """
    folder = resolve_output_folder(spark, output_dir, "decision_reasons")
    bundle = load_or_train_bundle(spark, data_dir, folder, bundle_dir, candidates)
    scored = checkpoint(
        bundle.score_batch(scoring_master(spark, data_dir, bundle.recipe.inputs))
    )
    highest_risk_rows = (
        scored.filter(col("prob") >= risk.MEDIUM.floor)
        .groupBy(CUSTOMER)
        .agg(F.max(struct("prob", *bundle.recipe.features)).alias("row"))
        .select(CUSTOMER, "row.*")
    )
    return add_decisions(
        explain.score_reasons(bundle, highest_risk_rows, reasons)
    ).selectExpr(
        f"{CUSTOMER} AS customer_id",
        "prob",
        "recommendation",
        "place",
        "feature",
        "feature_value",
        "typical_value",
        "prob_increase",
    )
