"""Model validation audits: point-in-time inputs, fair lending and stress testing."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    when,
)

from riskmill.functions import risk
from riskmill.functions.money import LENIENT, STRICT
from riskmill.models.candidates import CANDIDATES, Candidate
from riskmill.models.fitting import predict
from riskmill.operators.columns import (
    replace_columns,
    create_small_dataframe,
    stack_columns,
)
from riskmill.operators.ordering import running_totals, windowed_totals
from riskmill.operators.score_log import get_latest_scores, get_customer_labels
from riskmill.operators.skew import find_frequent_keys
from riskmill.plans.features import scoring_master
from riskmill.plans.training import load_or_train_bundle
from riskmill.runtime import broadcast_if_small, resolve_output_folder, stage
from riskmill.schema import (
    APPLICATIONS,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    FINANCIALS,
    LABEL,
    LOANS,
    MODEL,
    SOURCES,
    require_columns,
)
from riskmill.sources.tables import read_score_log, read_source, read_sources

# Feature overrides per scenario, as SQL expressions evaluated against the original values.
Scenarios = Mapping[str, Mapping[str, str]]

_INCOME_DOWN = {
    "annual_income": "annual_income * 0.8",
    "monthly_income": "monthly_income * 0.8",
    "debt_to_income_ratio": "debt_to_income_ratio / 0.8",
    "payment_to_income_ratio": "payment_to_income_ratio / 0.8",
    "monthly_free_cash_flow": "monthly_free_cash_flow - monthly_income * 0.2",
}
_SCORE_DOWN = {"credit_score": "credit_score - 50"}
ADVERSE_SCENARIOS: Scenarios = {
    "base": {},
    "income_down": _INCOME_DOWN,
    "score_down": _SCORE_DOWN,
    "both": _INCOME_DOWN | _SCORE_DOWN,
}

_TIMELINE_ROWS_PER_TASK = 500_000


def point_in_time_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer data available as of each score, and the number of rows received later.

    This is an as-of join with six tables. Scores and source records are unioned into one timeline
    per customer and state is carried forward, so duplicate keys on both sides never fan out.
    """
    features = {
        DEMOGRAPHICS.name: ("annual_income", LENIENT.amount("annual_income")),
        FINANCIALS.name: ("debt_to_income_ratio", col("debt_to_income_ratio")),
        LOANS.name: ("loan_amount", STRICT.amount("loan_amount")),
        CREDIT_HISTORY.name: ("credit_score", col("credit_score")),
    }
    score_log = read_score_log(spark, data_dir)
    sources = read_sources(spark, data_dir)
    event_dfs = [
        score_log.selectExpr("customer_id", "scored_at AS at", "score_id", MODEL)
    ]
    for source in SOURCES:
        _, feature = features.get(source.name, (None, lit(None).cast("double")))
        source_df = sources[source.name].dropna(subset=[source.key])
        columns = source.key, "received_at", lit(source.name), nanvl(feature, lit(None))
        event_dfs.append(
            source_df.select(*columns).toDF("customer_id", "at", "source", "figure")
        )
    timeline = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    )

    def when_source(source_name: str, value: Column) -> Column:
        return when(col("source") == source_name, value)

    latest_exprs = {
        name: when_source(source, struct("at", "figure"))
        for source, (name, _) in features.items()
    }
    count_exprs = {
        source.name: when_source(source.name, col("copies")).otherwise(0)
        for source in SOURCES
    }
    return (
        _accumulate_timelines(timeline, latest_exprs, count_exprs)
        .filter("score_id IS NOT NULL")
        .selectExpr(
            "score_id",
            "customer_id",
            MODEL,
            " + ".join(f"int({name}_so_far > 0)" for name in count_exprs)
            + " AS sources_known",
            " + ".join(f"{name}_total - {name}_so_far" for name in count_exprs)
            + " AS later_rows",
            *(f"{name}_so_far.figure AS {name}" for name in latest_exprs),
        )
    )


def fair_lending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's approval and error rates by 10-year age band and marital status.

    ``approval_ratio`` compares a segment's approval rate with that of all other customers.
    """
    demographics = (
        read_source(spark, data_dir, DEMOGRAPHICS)
        .groupBy(col(DEMOGRAPHICS.key).alias("customer_id"))
        .agg(F.max(struct("received_at", "age", "marital_status")).alias("latest"))
        .selectExpr(
            "customer_id",
            "string(floor(latest.age / 10) * 10) AS age",
            "latest.marital_status",
        )
    )
    customers = (
        get_latest_scores(read_score_log(spark, data_dir))
        .withColumn("approved", risk.band_order(col("prob")) == risk.LOW.order)
        .join(demographics, "customer_id", "left")
        .join(
            get_customer_labels(read_source(spark, data_dir, APPLICATIONS)),
            "customer_id",
            "left",
        )
    )
    segments = stage(
        stack_columns(customers, ["age", "marital_status"], [MODEL, "approved", LABEL])
        .groupBy(
            MODEL, col("column_name").alias("dimension"), col("value").alias("segment")
        )
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(approved) AS approvals"),
            expr(
                f"avg(IF({LABEL} = 0, int(NOT approved), NULL)) AS good_unapproved_rate"
            ),
            expr(f"avg(IF({LABEL} = 1, int(approved), NULL)) AS bad_approved_rate"),
        )
    )
    totals = segments.groupBy(MODEL, "dimension").agg(
        F.sum("customers").alias("everyone"), F.sum("approvals").alias("all_approvals")
    )
    reference_rate_sql = "try_divide(all_approvals - approvals, everyone - customers)"
    return segments.join(broadcast_if_small(totals), [MODEL, "dimension"]).selectExpr(
        MODEL,
        "dimension",
        "segment",
        "customers",
        "approvals / customers AS approval_rate",
        f"try_divide(approvals / customers, {reference_rate_sql}) AS approval_ratio",
        "good_unapproved_rate",
        "bad_approved_rate",
    )


def portfolio_stress_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    scenarios: Scenarios = ADVERSE_SCENARIOS,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Compute new applicants' risk band transitions and expected default amounts per scenario.

    Scenarios are applied after imputation and scored with the selected model, without refitting.
    """
    output_path = resolve_output_folder(spark, output_dir, "portfolio_stress_test")
    bundle = load_or_train_bundle(spark, data_dir, output_path, bundle_dir, candidates)
    master = scoring_master(spark, data_dir, [*bundle.recipe.inputs, "loan_amount"])
    band = risk.risk_category(risk.band_order(col("prob")))
    baseline = stage(
        bundle.score_batch(master).withColumn("from_band", band).drop("prob")
    )
    scenario_dfs = []
    for name, overrides in scenarios.items():
        require_columns(baseline, overrides, f"Scenario {name}")
        scenario_dfs.append(
            replace_columns(baseline, overrides).withColumn("scenario", lit(name))
        )
    transition_keys = ["scenario", "from_band", "to_band"]
    transitions = (
        predict(bundle.model, reduce(DataFrame.union, scenario_dfs))
        .withColumn("to_band", band)
        .groupBy(*transition_keys)
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(loan_amount) AS total_amount"),
            expr("sum(loan_amount * prob) AS expected_default_amount"),
        )
    )
    categories = [risk_band.category for risk_band in risk.BANDS]
    cells = product(scenarios, categories, categories)
    grid = create_small_dataframe(
        spark, cells, "scenario string, from_band string, to_band string"
    )
    return grid.join(transitions, transition_keys, "left").fillna(0)


def _accumulate_timelines(
    timeline: DataFrame,
    latest_exprs: Mapping[str, Column],
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Merge duplicates, then forward-fill ``latest_exprs`` and sum ``count_exprs`` in time order.

    Non-skewed timelines use a window function. Hot keys are range-partitioned instead. A score
    with a null customer ID forms its own timeline. The partition count scales with the number of
    events, so the data each task aggregates and sorts stays bounded.
    """
    by = ["customer_id", "anonymous"]
    order_by = ["at", "score_id", "source", "figure"]
    hot_keys = find_frequent_keys(timeline, ["customer_id"])
    timeline = timeline.withColumn(
        "anonymous", expr("IF(customer_id IS NULL, score_id, NULL)")
    )

    def merge_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*timeline.columns, *extra_keys).agg(
            F.sum("copies").alias("copies")
        )

    events = timeline.withColumn("copies", lit(1))
    non_skewed = (
        events
        if hot_keys is None
        else events.join(hot_keys, "customer_id", "left_anti")
    )
    non_skewed = non_skewed.repartition(_timeline_partition_count(timeline), *by)
    totals = windowed_totals(
        merge_duplicates(non_skewed), by, order_by, latest_exprs, **count_exprs
    )
    if hot_keys is None:
        return totals
    skewed = events.withColumn("_origin", spark_partition_id())
    skewed = skewed.join(hot_keys, "customer_id", "left_semi")
    num_partitions = _timeline_partition_count(skewed)
    # Pre-aggregate by source partition so a heavily duplicated event does not overload one task.
    skewed = merge_duplicates(
        skewed.repartition(num_partitions, *timeline.columns, "_origin"), "_origin"
    )
    skewed = merge_duplicates(skewed.repartition(num_partitions, *timeline.columns))
    return totals.unionByName(
        running_totals(
            skewed, by, order_by, latest_exprs, num_partitions, **count_exprs
        )
    )


def _timeline_partition_count(events: DataFrame) -> int:
    min_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, math.ceil(events.count() / _TIMELINE_ROWS_PER_TASK))
