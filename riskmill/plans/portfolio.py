"""Credit portfolio reports: default rates, exposure, review queues and risk band migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from riskmill.functions import risk
from riskmill.operators.cleaning import clean_loans
from riskmill.operators.columns import stack_columns, aggregate_into_bins
from riskmill.operators.decisions import filter_valid_scores
from riskmill.operators.master import build_master, count_master_labels, is_labeled
from riskmill.operators.metrics import default_rates
from riskmill.operators.ordering import running_totals
from riskmill.operators.score_log import (
    count_band_transitions,
    get_latest_scores,
    get_customer_labels,
)
from riskmill.operators.splitting import class_sizes
from riskmill.plans.features import split_sizes
from riskmill.runtime import run_concurrently
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CUSTOMER,
    GEOGRAPHY,
    LABEL,
    LOANS,
    MODEL,
    SCORING_BATCH,
    TRAINING_BATCH,
)
from riskmill.sources.tables import read_score_log, read_source, read_sources

# The production scorecard and the candidate being evaluated to replace it.
CHAMPION = "champion"
CHALLENGER = "challenger"

SEGMENT_DIMENSIONS = (
    "employment_type",
    "education",
    "marital_status",
    "account_status_code",
    "loan_type",
    "origination_channel",
    "marketing_campaign",
    "state",
)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and default rate of the training master table."""
    return count_master_labels(
        read_sources(spark, data_dir, TRAINING_BATCH)
    ).selectExpr(
        "master_rows",
        "defaults + non_defaults AS labeled_rows",
        "master_rows - defaults - non_defaults AS unlabeled_rows",
        "defaults",
        "non_defaults",
        "try_divide(defaults, defaults + non_defaults) AS default_rate",
        "try_divide(non_defaults, defaults + non_defaults) AS non_default_rate",
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of labeled master rows, overall and per dimension value."""
    sources = read_sources(spark, data_dir, TRAINING_BATCH)
    master = build_master(sources, [LABEL, *SEGMENT_DIMENSIONS], within=()).filter(
        is_labeled()
    )
    master = master.withColumn("all", lit("all"))
    unpivoted = stack_columns(master, ["all", *SEGMENT_DIMENSIONS], [LABEL])
    segments = unpivoted.toDF(LABEL, "dimension", "segment").groupBy(
        "dimension", "segment"
    )
    return segments.agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("defaults"),
        avg(LABEL).alias("default_rate"),
    )


def default_rate_comparison(
    spark: SparkSession, data_dir: str, model: str = CHAMPION
) -> DataFrame:
    """Compare the train and test default rates with the predicted rate for new applicants."""
    applicants = read_source(spark, data_dir, APPLICATIONS, [SCORING_BATCH])
    predictions = (
        filter_valid_scores(_read_latest_scores(spark, data_dir, model))
        .join(
            applicants.select(col(CUSTOMER).alias("customer_id")).distinct(),
            "customer_id",
        )
        .select(risk.predicted_default(col("prob")).alias(LABEL))
    )
    (train_sizes, test_sizes), predicted_sizes = run_concurrently(
        spark, lambda: split_sizes(spark, data_dir), lambda: class_sizes(predictions)
    )
    return default_rates(spark, train_sizes, test_sizes, predicted_sizes)


def exposure_by_risk_band(
    spark: SparkSession, data_dir: str, model: str = CHAMPION
) -> DataFrame:
    """Sum requested and expected default amounts by batch, loan type and risk band."""
    customer_loans = (
        clean_loans(read_source(spark, data_dir, LOANS))
        .accepted.groupBy("customer_id", BATCH, "loan_type")
        .agg(count("*").alias("loans"), F.sum("loan_amount").alias("amount"))
    )
    scores = _read_latest_scores(spark, data_dir, model).withColumn(
        "band", risk.band_order(col("prob"))
    )
    category = coalesce(risk.risk_category(col("band")), lit("Unscored"))
    return (
        customer_loans.join(scores, "customer_id", "left")
        .groupBy(BATCH, "loan_type", category.alias("risk_category"))
        .agg(
            F.sum("loans").alias("loans"),
            zeroifnull(F.sum("amount")).alias("total_amount"),
            zeroifnull(F.sum(col("prob") * col("amount"))).alias(
                "expected_default_amount"
            ),
        )
    )


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new applicants needing manual review per scorecard and branch, highest risk first."""
    scores = get_latest_scores(read_score_log(spark, data_dir))
    loans = read_source(spark, data_dir, LOANS, [SCORING_BATCH])
    pending_reviews = (
        scores.filter(risk.band_order(col("prob")) == risk.MEDIUM.order)
        .select(MODEL, "customer_id", "prob")
        .join(loans.select("customer_id", "branch_code").distinct(), "customer_id")
    )
    order_by = [desc("prob"), "customer_id"]
    return running_totals(
        pending_reviews, [MODEL, "branch_code"], order_by, queued=lit(1)
    ).selectExpr(
        MODEL,
        "branch_code",
        "int(queued_so_far) AS place",
        "customer_id",
        "prob",
        "queued_total AS queue_length",
    )


def model_swap_matrix(
    spark: SparkSession,
    data_dir: str,
    champion: str = CHAMPION,
    challenger: str = CHALLENGER,
) -> DataFrame:
    """Cross-tabulate champion and challenger recommendations, with customer and default counts."""
    num_bands = len(risk.BANDS)
    band_index = risk.band_order(col("prob")) - 1
    labels = get_customer_labels(read_source(spark, data_dir, APPLICATIONS))
    customers = (
        _read_latest_scores(spark, data_dir, champion, challenger)
        .groupBy("customer_id")
        .agg(
            F.max(when(col(MODEL) == champion, band_index)).alias("now"),
            F.max(when(col(MODEL) == challenger, band_index)).alias("proposed"),
        )
        .dropna()
        .join(labels, "customer_id", "left")
    )
    aggregations = {
        "customers": count("*"),
        "labeled_customers": count(LABEL),
        "defaults": F.sum(LABEL),
    }
    cell_index = col("now") * num_bands + col("proposed")
    return aggregate_into_bins(
        customers, [], cell_index, range(num_bands * num_bands), **aggregations
    ).select(
        risk.recommendation(expr(f"int(cell DIV {num_bands}) + 1")).alias(
            "champion_recommendation"
        ),
        risk.recommendation(expr(f"cell % {num_bands} + 1")).alias(
            "challenger_recommendation"
        ),
        *(zeroifnull(name).alias(name) for name in aggregations),
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk band transitions between each customer's consecutive scores, per scorecard."""
    from_band_total = F.sum("moves").over(Window.partitionBy(MODEL, "previous"))
    return (
        count_band_transitions(read_score_log(spark, data_dir))
        .groupBy(MODEL, "previous", "band")
        .agg(F.sum("count").alias("moves"), count("*").alias("customers"))
        .select(
            MODEL,
            risk.risk_category(col("previous")).alias("from_band"),
            risk.risk_category(col("band")).alias("to_band"),
            "moves",
            "customers",
            (col("moves") / from_band_total).alias("share"),
        )
    )


def regional_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring volume, mean probability and auto-rejects by scorecard, state and month."""
    customer_states = (
        read_source(spark, data_dir, GEOGRAPHY)
        .groupBy(col(GEOGRAPHY.key).alias("customer_id"))
        .agg(F.max(struct("received_at", "state"))["state"].alias("state"))
    )
    month = trunc(col("scored_at").cast("date"), "month").alias("score_month")
    # Pre-aggregate by customer and month so that frequently scored customers do not skew the join.
    monthly_scores = (
        filter_valid_scores(read_score_log(spark, data_dir))
        .select("score_id", "customer_id", MODEL, month, "prob")
        .distinct()
        .groupBy("customer_id", MODEL, "score_month")
        .agg(
            count("*").alias("scores"),
            F.sum("prob").alias("prob_sum"),
            count_if(col("prob") >= risk.VERY_HIGH.floor).alias("auto_rejects"),
        )
    )
    return (
        monthly_scores.join(customer_states, "customer_id", "left")
        .groupBy(MODEL, "state", "score_month")
        .agg(
            F.sum("scores").alias("scores"),
            count("customer_id").alias("customers"),
            (F.sum("prob_sum") / F.sum("scores")).alias("mean_prob"),
            F.sum("auto_rejects").alias("auto_rejects"),
        )
    )


def _read_latest_scores(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    return get_latest_scores(
        read_score_log(spark, data_dir).filter(col(MODEL).isin(*models))
    )
