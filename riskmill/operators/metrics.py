"""Evaluation metrics that compare model scores with observed labels.

``scores`` has a ``prob`` and a 0/1 ``defaulted`` per row, and a ``model_name`` unless the caller
specifies other grouping columns. Tied scores are aggregated into one row before sorting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from riskmill.functions import risk
from riskmill.operators.columns import create_small_dataframe, aggregate_into_bins
from riskmill.operators.ordering import running_totals
from riskmill.runtime import broadcast_if_small, checkpoint
from riskmill.schema import LABEL, MODEL

_ESTIMATE_BINS = 4096

# AUC over distinct scores in descending order: for each non-default, count the defaults with a
# higher score, with ties counting half. Pair counts can overflow a bigint, hence the doubles.
_PAIR_COUNT_SQL = "double(sum(defaults)) * sum(non_defaults)"
_AUC_SQL = f"try_divide(sum(non_defaults * (defaults_so_far - defaults / 2)), {_PAIR_COUNT_SQL})"


def roc_auc(
    scores: DataFrame, by: Sequence[str] = (MODEL,), score_col: str = "prob"
) -> DataFrame:
    """Compute each group's exact ``roc_auc`` (null with only one class) and supporting counts."""
    return (
        _cumulative_counts_by_score(scores, by, score_col)
        .groupBy(*by)
        .agg(
            expr(f"{_AUC_SQL} AS roc_auc"),
            expr("sum(defaults + non_defaults) AS row_count"),
            expr("sum(defaults) AS defaults"),
            expr("count(*) AS distinct_values"),
        )
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return each model's ``fpr`` and ``tpr`` at every distinct ``threshold``, plus the origin."""

    def point_sql(index: str, threshold: str, non_defaults: str, defaults: str) -> str:
        return (
            f"struct({index} AS point, {threshold} AS threshold,"
            f" try_divide({non_defaults}, non_defaults_total) AS fpr,"
            f" try_divide({defaults}, defaults_total) AS tpr)"
        )

    origin = point_sql("0L", "double(NULL)", "0", "0")
    point = point_sql("levels_so_far", "prob", "non_defaults_so_far", "defaults_so_far")
    return _cumulative_counts_by_score(scores, [MODEL], "prob").selectExpr(
        MODEL,
        f"inline(IF(levels_so_far = 1, array({origin}, {point}), array({point})))",
    )


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's accuracy, exact ROC-AUC, and precision, recall and F1 for defaults."""
    predicted = risk.predicted_default(col("prob"))
    return (
        _cumulative_counts_by_score(scores, [MODEL], "prob")
        .groupBy(MODEL)
        .agg(
            F.sum(col("defaults") * predicted).alias("tp"),
            F.sum(col("non_defaults") * predicted).alias("fp"),
            F.sum(col("defaults") * (1 - predicted)).alias("fn"),
            F.sum(col("non_defaults") * (1 - predicted)).alias("tn"),
            expr(f"{_AUC_SQL} AS roc_auc"),
        )
        .selectExpr(
            MODEL,
            "tp + fp + fn + tn AS row_count",
            "tp + fn AS defaults",
            "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
            "zeroifnull(try_divide(tp, tp + fp)) AS default_precision",
            "zeroifnull(try_divide(tp, tp + fn)) AS default_recall",
            "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1",
            "roc_auc",
        )
    )


def best_model(
    report: DataFrame, metric: str, tie_order: Sequence[str] = ()
) -> str | None:
    """Return the model with the highest ``metric``, breaking ties by ``tie_order``, then name."""
    tie_rank = array_position(lit(list(tie_order)).cast("array<string>"), col(MODEL))
    best = report.dropna(subset=[metric]).orderBy(desc(metric), tie_rank, MODEL).first()
    return best and best[MODEL]


def mark_best(report: DataFrame, model_name: str | None) -> DataFrame:
    """Add ``is_best``, which is true for the rows of ``model_name``."""
    return report.withColumn("is_best", col(MODEL).eqNullSafe(model_name))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count each model's customers for all four combinations of ``actual`` and ``predicted``."""
    cell = 2 * col(LABEL) + risk.predicted_default(col("prob"))
    return aggregate_into_bins(
        scores, [MODEL], cell, range(4), customers=count("*")
    ).selectExpr(
        MODEL,
        "int(cell DIV 2) AS actual",
        "cell % 2 AS predicted",
        "zeroifnull(customers) AS customers",
    )


def default_rates(
    spark: SparkSession,
    train: Mapping[int, int],
    test: Mapping[int, int],
    predicted: Mapping[int, int],
) -> DataFrame:
    """Compute the train, test and predicted default rates from per-class row counts."""
    populations = {"Train Set": train, "Test Set": test, "Predictions": predicted}
    rows = (
        (name, sum(counts.values()), counts[1]) for name, counts in populations.items()
    )
    counts_df = create_small_dataframe(
        spark, rows, "population string, row_count bigint, defaults bigint"
    )
    return counts_df.withColumn("default_rate", try_divide("defaults", "row_count"))


def band_backtest(scores: DataFrame) -> DataFrame:
    """Compare mean predicted probability with observed default rate per model and risk band."""
    bands = aggregate_into_bins(
        scores,
        [MODEL],
        risk.band_order(col("prob")),
        risk.BAND_ORDERS,
        customers=count("*"),
        defaults=F.sum(LABEL),
        default_rate=avg(LABEL),
        mean_prob=avg("prob"),
    )
    named = bands.withColumn("cell", risk.risk_category(col("cell")))
    return named.withColumnRenamed("cell", "risk_category").fillna(
        0, ["customers", "defaults"]
    )


def cutoff_sweep(scores: DataFrame) -> DataFrame:
    """Compute each model's approvals, and the defaults among them, at cutoffs from 1% to 99%.

    Each score is counted once, at the lowest cutoff that approves it, followed by a cumulative sum.
    """
    # Floating-point error can push prob * 100 across an integer, so check adjacent cutoffs too.
    pct = floor(col("prob") * 100)
    first_cutoff = pct + sum(
        (col("prob") >= (pct + step) / 100).cast("int") for step in (0, 1)
    )
    model_window = Window.partitionBy(MODEL)
    cumulative_window = model_window.orderBy("cell")
    return (
        aggregate_into_bins(
            scores,
            [MODEL],
            first_cutoff,
            range(1, 102),
            added=count("*"),
            bad=F.sum(LABEL),
        )
        .select(
            MODEL,
            col("cell").alias("cutoff_pct"),
            zeroifnull(F.sum("added").over(cumulative_window)).alias("approved"),
            zeroifnull(F.sum("bad").over(cumulative_window)).alias("approved_defaults"),
            F.sum("added").over(model_window).alias("customers"),
            F.sum("bad").over(model_window).alias("defaults"),
        )
        .filter("cutoff_pct < 100")
        .selectExpr(
            "* EXCEPT (customers, defaults)",
            "approved / customers AS approval_rate",
            "try_divide(approved_defaults, approved) AS approved_default_rate",
            "try_divide(defaults - approved_defaults, defaults) AS defaults_avoided_rate",
        )
    )


def estimate_roc_auc(
    scores: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Return ``customers``, ``defaults`` and an ``auc_estimate`` within ``tolerance`` per group.

    Probabilities are counted in fixed bins instead of being ranked. Only pairs with different
    scores in the same bin can be misranked, which bounds the error. Groups whose error bound
    exceeds the tolerance fall back to the exact ROC-AUC.
    """
    descending_window = Window.partitionBy(*by).orderBy(desc("bin"))
    uncertain_pairs = "sum(IF(mixed, double(defaults) * non_defaults, 0))"
    # The square root makes bins finer near 0, where most probabilities of default lie.
    estimates = checkpoint(
        scores.groupBy(*by, floor(sqrt("prob") * _ESTIMATE_BINS).alias("bin"))
        .agg(*_class_counts(), expr("min(prob) < max(prob) AS mixed"))
        .withColumn("defaults_so_far", F.sum("defaults").over(descending_window))
        .groupBy(*by)
        .agg(
            expr("sum(defaults + non_defaults) AS customers"),
            expr("sum(defaults) AS defaults"),
            expr(f"{_AUC_SQL} AS auc_estimate"),
            expr(
                f"{uncertain_pairs} / 2 > {tolerance} * {_PAIR_COUNT_SQL} AS too_coarse"
            ),
        )
    )
    within_tolerance = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_keys = estimates.filter("too_coarse").select(*by)
    if fallback_keys.isEmpty():
        return within_tolerance
    exact = roc_auc(
        scores.join(broadcast_if_small(fallback_keys), list(by), "left_semi"), by
    )
    return within_tolerance.union(exact.select(*by, "row_count", "defaults", "roc_auc"))


def _class_counts() -> list[Column]:
    return [
        expr(f"sum({LABEL}) AS defaults"),
        expr(f"sum(1 - {LABEL}) AS non_defaults"),
    ]


def _cumulative_counts_by_score(
    scores: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Return one row per group and distinct score, with running totals by descending score."""
    return running_totals(
        scores.groupBy(*by, score_col).agg(*_class_counts()),
        by,
        [desc(score_col)],
        levels=lit(1),
        defaults=col("defaults"),
        non_defaults=col("non_defaults"),
    )
