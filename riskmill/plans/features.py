"""Feature preparation (encoding, imputation, train/test split, scaling) and feature reports."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskmill.functions import codes
from riskmill.models.recipe import (
    FeatureRecipe,
    checkpoint_master_with_draws,
    prepare_training,
)
from riskmill.operators.cleaning import standardize_categories
from riskmill.operators.columns import (
    add_missing_keys,
    create_small_dataframe,
    stack_columns,
)
from riskmill.operators.drift import population_stability
from riskmill.operators.encoding import fit_vocabulary
from riskmill.operators.master import build_master, count_master_labels, is_labeled
from riskmill.operators.metrics import roc_auc
from riskmill.operators.profiling import estimate_quantiles, missing_values
from riskmill.operators.quantiles import median_values, medians
from riskmill.operators.scaling import AFFORDABILITY_RATIOS, Scaler, with_ratios
from riskmill.operators.screening import most_correlated_columns, information_values
from riskmill.operators.skew import find_frequent_keys, join_all
from riskmill.operators.splitting import (
    DRAW,
    assign_stratified_split,
    balanced_weights,
    held_out_sizes,
)
from riskmill.runtime import checkpoint, resolve_output_folder, run_concurrently, stage
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CATEGORY_FEATURES,
    CUSTOMER,
    DEMOGRAPHICS,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SCORING_BATCH,
    TRAINING_BATCH,
    require_columns,
)
from riskmill.sources.exports import write_json, write_table
from riskmill.sources.tables import read_source, read_sources

# Master columns excluded from feature screening because they identify a row or hold free text.
_NOT_SCREENED = (CUSTOMER, "application_id", "applied_at", "officer_note")


def training_master(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the master for the training batch with the label and the given columns."""
    sources = read_sources(spark, data_dir, TRAINING_BATCH)
    return build_master(sources, [LABEL, *columns], within=())


def scoring_master(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = FEATURES,
    fill_medians: bool = True,
) -> DataFrame:
    """Build the master for the scoring batch with the given columns."""
    sources = read_sources(spark, data_dir, SCORING_BATCH)
    return build_master(sources, columns, within=(), fill_medians=fill_medians)


def split_sizes(
    spark: SparkSession, data_dir: str
) -> tuple[dict[int, int], dict[int, int]]:
    """Compute the per-class sizes of the train and test sets from label counts alone."""
    counts = count_master_labels(read_sources(spark, data_dir, TRAINING_BATCH)).first()
    sizes = {0: counts.non_defaults, 1: counts.defaults}
    test_sizes = held_out_sizes(sizes)
    return {
        label: size - test_sizes[label] for label, size in sizes.items()
    }, test_sizes


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the category encoding on the training batch and save it as ``vocabulary``."""
    folder = resolve_output_folder(spark, output_dir, "category_vocabulary")
    return write_table(_training_vocabulary(spark, data_dir), f"{folder}/vocabulary")


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and encode the labeled rows, saving the feature order, medians and vocabulary."""
    master = stage(training_master(spark, data_dir))
    recipe = FeatureRecipe.fit(master)
    recipe.save(resolve_output_folder(spark, output_dir, "training_matrix"))
    return recipe.apply(master.filter(is_labeled()))


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the scoring batch with its own medians and encode it with the training vocabulary."""

    def load_master_and_medians() -> tuple[DataFrame, dict[str, float | None]]:
        master = scoring_master(spark, data_dir)
        require_columns(master, FEATURES, "The model")
        master = stage(master)
        return master, median_values(master, NUMERIC_FEATURES)

    (master, batch_medians), vocabulary = run_concurrently(
        spark,
        load_master_and_medians,
        lambda: checkpoint(_training_vocabulary(spark, data_dir)),
    )
    return FeatureRecipe(batch_medians, CATEGORY_FEATURES, vocabulary).apply(master)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled row to train or test with an exact 80/20 split, stratified by label."""
    labeled = training_master(spark, data_dir).filter(is_labeled())
    return assign_stratified_split(
        checkpoint_master_with_draws(labeled, with_features=False)
    ).drop(DRAW)


def standard_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize both splits using training set statistics, which are saved as ``scaler``."""
    data = prepare_training(training_master(spark, data_dir))
    scaler = Scaler.fit(data.train, data.recipe.features)
    folder = resolve_output_folder(spark, output_dir, "standard_scaling")
    write_json(spark, asdict(scaler), f"{folder}/scaler")
    return scaler.transform(data.matrix.drop(DRAW))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give each class equal total weight in the training set."""
    train_sizes, _ = split_sizes(spark, data_dir)
    rows = [
        (label, train_sizes[label], weight)
        for label, weight in balanced_weights(train_sizes).items()
    ]
    return create_small_dataframe(
        spark, rows, f"{LABEL} int, train_rows bigint, weight double"
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affordability ratios for every master row."""
    inputs = [name for pair in AFFORDABILITY_RATIOS.values() for name in pair]
    return with_ratios(build_master(read_sources(spark, data_dir), inputs)).drop(
        *inputs
    )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's imputation median and missing count in training and scoring."""
    master = _build_combined_master(spark, data_dir, LABEL)
    rows = stage(
        master.drop(CUSTOMER).filter(is_labeled() | (col(BATCH) == SCORING_BATCH))
    )
    batch_stats = missing_values(rows, NUMERIC_FEATURES, [BATCH]).unionByName(
        medians(rows, NUMERIC_FEATURES, [BATCH]), allowMissingColumns=True
    )
    report = (
        batch_stats.groupBy(col("column_name").alias("feature"))
        .pivot(BATCH, [TRAINING_BATCH, SCORING_BATCH])
        .agg(F.max("median").alias("median"), F.max("missing_count").alias("missing"))
    )
    return add_missing_keys(report, "feature", NUMERIC_FEATURES).selectExpr(
        "feature",
        "train_median",
        "score_median",
        "zeroifnull(train_missing) AS train_missing",
        "zeroifnull(score_missing) AS score_missing",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p1, p25, p50, p75 and p99 of each numeric feature per batch in a single pass."""
    master = build_master(read_sources(spark, data_dir), NUMERIC_FEATURES)
    quantiles = estimate_quantiles(master, NUMERIC_FEATURES, (1, 25, 50, 75, 99), BATCH)
    return quantiles.withColumnRenamed("column_name", "feature")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift (PSI) between the training and scoring batches."""
    master = stage(_build_combined_master(spark, data_dir).drop(CUSTOMER))
    drift = population_stability(master, NUMERIC_FEATURES, col(BATCH) == TRAINING_BATCH)
    return drift.toDF("feature", "psi", "train_mean", "score_mean")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC and its strength, ``max(AUC, 1 - AUC)``."""
    master = stage(training_master(spark, data_dir).drop(CUSTOMER))
    recipe = FeatureRecipe.fit(master)
    unpivoted = stack_columns(
        recipe.apply(master.filter(is_labeled())), recipe.features, [LABEL]
    )
    report = roc_auc(unpivoted.dropna(subset=["value"]), ["column_name"], "value")
    return add_missing_keys(report, "column_name", recipe.features).selectExpr(
        "column_name AS feature",
        "roc_auc",
        "greatest(roc_auc, 1 - roc_auc) AS strength",
        "zeroifnull(distinct_values) AS distinct_values",
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate feature's information value and its most correlated numeric column."""
    master = build_master(read_sources(spark, data_dir, TRAINING_BATCH), within=())
    labeled = stage(with_ratios(master.filter(is_labeled())).drop(*_NOT_SCREENED))
    string_columns = [name for name, dtype in labeled.dtypes if dtype == "string"]
    numeric_columns = [
        name for name in labeled.columns if name not in (*string_columns, LABEL)
    ]
    iv_scores, correlations = run_concurrently(
        spark,
        lambda: information_values(labeled, numeric_columns, string_columns),
        lambda: most_correlated_columns(labeled, numeric_columns),
    )
    report = add_missing_keys(
        iv_scores, "column_name", [*numeric_columns, *string_columns]
    )
    return report.join(correlations, "column_name", "left").selectExpr(
        "column_name AS feature",
        "zeroifnull(bins) AS bins",
        "zeroifnull(information_value) AS information_value",
        "max_correlation",
        "closest_feature",
    )


def _build_combined_master(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    sources = read_sources(spark, data_dir, TRAINING_BATCH, SCORING_BATCH)
    return build_master(sources, [*NUMERIC_FEATURES, *extra_columns])


def _training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the master's category vocabulary, reading only the two sources that determine it."""
    demographics = read_source(spark, data_dir, DEMOGRAPHICS, [TRAINING_BATCH])
    require_columns(demographics, CATEGORY_FEATURES, "The model")
    categories = standardize_categories(demographics, codes.EMPLOYMENT).select(
        col(DEMOGRAPHICS.key).alias(CUSTOMER), *CATEGORY_FEATURES
    )
    applicants = read_source(spark, data_dir, APPLICATIONS, [TRAINING_BATCH]).select(
        CUSTOMER
    )
    tables = [categories, applicants.distinct()]
    joined = join_all(
        tables, [], [CUSTOMER], find_frequent_keys(categories, [CUSTOMER])
    )
    return fit_vocabulary(joined, CATEGORY_FEATURES)
