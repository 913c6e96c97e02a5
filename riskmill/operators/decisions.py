"""Derive lending decisions from probabilities and summarize them.

``scores`` has a ``model_name``, a ``customer_id`` and a nullable ``prob``, whether it comes from
a scorecard's log or from a model trained here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from riskmill.functions import risk
from riskmill.operators.columns import aggregate_into_bins
from riskmill.runtime import broadcast_if_small, checkpoint
from riskmill.schema import MODEL

DECISION_COLUMNS = (
    "customer_id",
    "prob",
    "predicted_default",
    "risk_category",
    "recommendation",
)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows whose ``prob`` is a valid probability."""
    return scores.filter(risk.is_probability(col("prob")))


def add_decisions(scores: DataFrame) -> DataFrame:
    """Add ``predicted_default``, ``risk_category`` and ``recommendation``."""
    band = risk.band_order(col("prob"))
    return scores.withColumns(
        {
            "predicted_default": risk.predicted_default(col("prob")),
            "risk_category": risk.risk_category(band),
            "recommendation": risk.recommendation(band),
        }
    )


def prediction_summary(scores: DataFrame) -> DataFrame:
    """Return each model's customer count, predicted class distribution and mean probability."""
    predicted = risk.predicted_default(col("prob"))
    return scores.groupBy(MODEL).agg(
        count("*").alias("customers"),
        count_if(predicted.isNull()).alias("missing_scores"),
        count_if(predicted == 1).alias("predicted_defaults"),
        count_if(predicted == 0).alias("predicted_non_defaults"),
        avg(100 * predicted).alias("default_pct"),
        avg(100 * (1 - predicted)).alias("non_default_pct"),
        avg("prob").alias("mean_prob"),
    )


def band_distribution(
    scores: DataFrame, by: tuple[str, ...] = (MODEL,), **counts: Column
) -> DataFrame:
    """Return ``customers``, ``pct`` and any extra ``counts`` for all four risk bands per group."""
    band = risk.band_order(col("prob"))
    bands = aggregate_into_bins(
        scores, by, band, risk.BAND_ORDERS, customers=count("*"), **counts
    )
    total_customers = F.sum("customers").over(Window.partitionBy(*by))
    return bands.fillna(0, ["customers", *counts]).select(
        *by,
        col("cell").alias("band_order"),
        risk.risk_category(col("cell")).alias("risk_category"),
        risk.recommendation(col("cell")).alias("recommendation"),
        "customers",
        try_divide(100 * col("customers"), total_customers).alias("pct"),
        *counts,
    )


def probability_histogram(scores: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count each model's probabilities in equal-width bins from its min to its max, inclusive."""
    valid_scores = checkpoint(filter_valid_scores(scores).select(MODEL, "prob"))
    # If all values are equal, use a range of width 1 centred on that value.
    margin = "IF(min(prob) = max(prob), 0.5D, 0D)"
    bounds = valid_scores.groupBy(MODEL).agg(
        expr(f"min(prob) - {margin} AS lo"), expr(f"max(prob) + {margin} AS hi")
    )
    with_bounds = valid_scores.join(broadcast_if_small(checkpoint(bounds)), MODEL)
    bin_index = expr(
        f"least(floor((prob - lo) / (hi - lo) * {num_bins}), {num_bins - 1})"
    )
    return aggregate_into_bins(
        with_bounds, [MODEL, "lo", "hi"], bin_index, range(num_bins), n=count("*")
    ).selectExpr(
        MODEL,
        "cell AS bin_index",
        f"lo + (hi - lo) * cell / {num_bins} AS bin_low",
        f"lo + (hi - lo) * (cell + 1) / {num_bins} AS bin_high",
        "zeroifnull(n) AS customers",
    )


def first_customers(scores: DataFrame, limit: int) -> DataFrame:
    """Return each model's first ``limit`` rows by customer ID, with the row number as ``place``.

    Spark applies the limit within each task before the shuffle, so few rows are shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(MODEL).orderBy("customer_id", "prob")
    )
    return scores.withColumn("place", row_number).filter(col("place") <= limit)


def decision_preview(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return each model's first ``limit`` decisions by customer ID."""
    return add_decisions(first_customers(scores, limit)).select(
        MODEL, "place", *DECISION_COLUMNS
    )


def probability_profile(scores: DataFrame, limit: int = 100) -> DataFrame:
    """Take each model's first ``limit`` valid scores and index them by ascending probability."""
    index = (
        F.row_number().over(Window.partitionBy(MODEL).orderBy("prob", "customer_id"))
        - 1
    )
    return first_customers(filter_valid_scores(scores), limit).select(
        MODEL, index.alias("sample_index"), "customer_id", "prob"
    )
