"""Views derived from the score log.

A single account may make up a large part of the log, so rows are always reduced map-side
before they are shuffled by customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from riskmill.functions import risk
from riskmill.operators.decisions import filter_valid_scores
from riskmill.operators.master import is_labeled
from riskmill.operators.ordering import with_lag
from riskmill.operators.skew import find_frequent_keys
from riskmill.schema import CUSTOMER, LABEL, MODEL

_HISTORY_KEYS = ["customer_id", MODEL]
_EVENT_ORDER = ["scored_at", "score_id"]


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest event per model and customer, even if its probability is missing.

    Also supports streaming input, where it keeps one event per model and customer as state.
    """
    return (
        score_log.filter(col("customer_id").isNotNull())
        .groupBy(*_HISTORY_KEYS)
        .agg(F.max(struct(*_EVENT_ORDER, "prob")).alias("latest"))
        .selectExpr(
            MODEL,
            "customer_id",
            "nanvl(latest.prob, NULL) AS prob",
            "latest.score_id",
            "latest.scored_at",
        )
    )


def get_customer_labels(applications: DataFrame) -> DataFrame:
    """Return one label per labeled customer; a default on any application counts as a default."""
    return (
        applications.filter(is_labeled())
        .groupBy(col(CUSTOMER).alias("customer_id"))
        .agg(F.max(LABEL).alias(LABEL))
    )


def get_labeled_scores(score_log: DataFrame, applications: DataFrame) -> DataFrame:
    """Join the latest scores to customer labels, dropping invalid and unlabeled scores."""
    return filter_valid_scores(get_latest_scores(score_log)).join(
        get_customer_labels(applications), "customer_id"
    )


def count_band_transitions(score_log: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive scores, per model and customer.

    Non-skewed histories use a window function. Hot keys are range-partitioned instead.
    """
    events = (
        filter_valid_scores(score_log)
        .dropna(subset=["customer_id"])
        .select(
            *_HISTORY_KEYS, *_EVENT_ORDER, risk.band_order(col("prob")).alias("band")
        )
    )
    hot_keys = find_frequent_keys(events, _HISTORY_KEYS)
    non_skewed = (
        events
        if hot_keys is None
        else events.join(hot_keys, _HISTORY_KEYS, "left_anti")
    )
    window = Window.partitionBy(*_HISTORY_KEYS).orderBy(*_EVENT_ORDER)
    # Duplicate events are adjacent, so one window both deduplicates and gets the previous band.
    lag_exprs = {"previous": F.lag("band"), "previous_id": F.lag("score_id")}
    lagged = non_skewed.withColumns(
        {name: lag.over(window) for name, lag in lag_exprs.items()}
    )
    counts = _aggregate_transitions(lagged.filter("previous_id != score_id"))
    if hot_keys is None:
        return counts
    skewed = events.join(hot_keys, _HISTORY_KEYS, "left_semi").distinct()
    return counts.union(
        _aggregate_transitions(with_lag(skewed, _HISTORY_KEYS, _EVENT_ORDER, "band"))
    )


def _aggregate_transitions(lagged: DataFrame) -> DataFrame:
    return (
        lagged.dropna(subset=["previous"])
        .groupBy(*_HISTORY_KEYS, "previous", "band")
        .count()
    )
