"""Platt scaling: recalibrate predicted probabilities by logistic regression on observed labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, greatest, least, lit, log

from riskmill.runtime import checkpoint, fits_broadcast
from riskmill.schema import LABEL, MODEL

_PROB_CLIP_BOUNDS = (0.000001, 0.999999)
_MAX_STEPS = 200
# Newton's method converges quadratically, so the step after one this small would be negligible.
_STEP_TOLERANCE = 1e-6


def calibrate(scores: DataFrame) -> DataFrame:
    """Fit the ``intercept`` and ``slope`` on each model's log-odds that minimize log loss.

    Also returns the loss before and after calibration. Under complete separation no minimum
    exists, and the fit is null. All models are fitted together using damped Newton steps, each
    of which is one aggregation over the distinct scores.
    """
    clipped = least(
        greatest("prob", lit(_PROB_CLIP_BOUNDS[0])), lit(_PROB_CLIP_BOUNDS[1])
    )
    score_counts = checkpoint(
        scores.groupBy(MODEL, log(clipped / (1 - clipped)).alias("x")).agg(
            count("*").alias("n"), F.sum(LABEL).alias("defaults")
        )
    )
    pos_x = "IF(defaults > 0, x, NULL)"
    neg_x = "IF(defaults < n, x, NULL)"
    model_stats = checkpoint(
        score_counts.groupBy(MODEL).agg(
            expr("sum(n) AS customers"),
            expr(f"{_mean_log_loss_sql('x')} AS loss_before"),
            expr("sum(defaults) / sum(n) AS default_rate"),
            expr("sum(n * x) / sum(n) AS centre"),
            expr(
                f"max({pos_x}) > min({neg_x}) AND max({neg_x}) > min({pos_x}) AS overlap"
            ),
        )
    )
    coefficients = _minimize_log_loss(score_counts, model_stats.filter("overlap"))
    return model_stats.join(coefficients, MODEL, "left").selectExpr(
        MODEL,
        "customers",
        "level - slope * centre AS intercept",
        "slope",
        "loss_before",
        "IF(loss > loss_before, loss_before, loss) AS loss_after",
    )


def _mean_log_loss_sql(log_odds: str) -> str:
    softplus = f"greatest({log_odds}, 0) + log1p(exp(-abs({log_odds})))"
    return f"sum(n * ({softplus}) - defaults * {log_odds}) / sum(n)"


def _minimize_log_loss(score_counts: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Fit ``level + slope * (x - centre)``; centring reduces correlation between coefficients."""
    state = model_stats.selectExpr(
        MODEL,
        "centre",
        "ln(default_rate / (1 - default_rate)) AS level",
        "0D AS slope",
        "0D AS level_step",
        "0D AS slope_step",
        "double('inf') AS loss",
        "false AS done",
    )
    can_broadcast = state.agg(fits_broadcast()).first()[0]
    for _ in range(_MAX_STEPS):
        active = state.filter("NOT done")
        if active.isEmpty():
            return state.select(MODEL, "level", "slope", "loss")
        updated = _newton_step(
            score_counts, broadcast(active) if can_broadcast else active
        )
        state = checkpoint(state.filter("done").unionByName(updated).hint("rebalance"))
    raise RuntimeError(f"Calibration did not converge in {_MAX_STEPS} steps")


def _newton_step(score_counts: DataFrame, state: DataFrame) -> DataFrame:
    """Take a full Newton step, or backtrack by half of the last step if it increased the loss."""
    steps = (
        score_counts.join(state, MODEL)
        .selectExpr("*", "x - centre AS u", "level + slope * (x - centre) AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr("*", "defaults - n * p AS residual", "n * p * (1 - p) AS weight")
        .groupBy(*state.columns)
        .agg(
            expr(f"{_mean_log_loss_sql('z')} AS new_loss"),
            expr("sum(residual) AS g0"),
            expr("sum(residual * u) AS g1"),
            expr("sum(weight) AS h00"),
            expr("sum(weight * u) AS h01"),
            expr("sum(weight * u * u) AS h11"),
        )
        .selectExpr("*", "h00 * h11 - h01 * h01 AS determinant")
        .selectExpr("*", "new_loss <= loss + 1e-12 AND determinant > 0 AS improved")
        .selectExpr(
            "*",
            "IF(improved, (h11 * g0 - h01 * g1) / determinant, level_step / 2) AS level_move",
            "IF(improved, (h00 * g1 - h01 * g0) / determinant, slope_step / 2) AS slope_move",
        )
    )
    return steps.selectExpr(
        MODEL,
        "centre",
        "level + IF(improved, level_move, -level_move) AS level",
        "slope + IF(improved, slope_move, -slope_move) AS slope",
        "level_move AS level_step",
        "slope_move AS slope_step",
        "IF(improved, new_loss, loss) AS loss",
        f"improved AND abs(level_move) < {_STEP_TOLERANCE} * (1 + abs(level))"
        f" AND abs(slope_move) < {_STEP_TOLERANCE} * (1 + abs(slope)) AS done",
    )
