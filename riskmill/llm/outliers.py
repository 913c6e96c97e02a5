"""Multivariate outlier detection using per-group minimum covariance determinant (MCD) estimates.

The MCD estimate is the mean and covariance of the most concentrated half of a group, so outliers
cannot mask themselves by inflating the variance. It is computed with concentration steps (Rousseeuw
and Van Driessen, 1999): select the half closest to the current estimate and refit on it. Two
initialisations, the mean and the median, are iterated together. The one that ends with the lower
determinant is reweighted once to include all inliers.

Every step scans all rows, but no group is ever collected. Tasks aggregate moments into narrow
distance bins and only those sums are shuffled; the bin at the cutoff gets a fractional weight.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    floor,
    lit,
    log,
    min_by,
    percentile_approx,
    struct,
    var_pop,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskmill.llm.batches import unique_column_name
from riskmill.operators.skew import join_lookup
from riskmill.runtime import checkpoint, ship_library, stage

MIN_GROUP_ROWS = 50
MAX_STEPS = 30

_SUPPORT_FRACTION = 0.5
_REWEIGHTING_QUANTILE = 0.975
_LOG_DETERMINANT_TOLERANCE = 0.01
_BINS_PER_LOG_UNIT = 64

_ESTIMATE_SCHEMA = pa.schema(
    {
        "cohort": pa.int64(),
        "start": pa.int32(),
        "centre": pa.list_(pa.float64()),
        "whitener": pa.list_(pa.float64()),
        "log_determinant": pa.float64(),
        "change": pa.float64(),
    }
)


@dataclass(frozen=True)
class Feature:
    """A non-null SQL expression and its minimum meaningful standard deviation.

    The square of ``least_spread`` is added to the variance as regularisation. A feature that is
    constant within the MCD support, as happens with duplicates, then neither makes the covariance
    singular nor turns every other row into an outlier.
    """

    expression: str
    least_spread: float


@dataclass(frozen=True)
class RobustModel:
    """Per-group centres and whitening matrices, stored in a DataFrame that can be of any size."""

    features: Mapping[str, Feature]
    by: tuple[str, ...]
    estimates: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Feature],
        by: Sequence[str],
        min_group_rows: int = MIN_GROUP_ROWS,
        family: str | None = None,
    ) -> "RobustModel":
        """Fit an estimate for each group of ``by``, treating null as a regular key value.

        A group with fewer than ``min_group_rows`` rows falls back to the nearest parent group that
        is large enough: ``by`` without its last column, and so on up to the whole table.

        Duplicates that dominate a group become its MCD support, even if they are outliers. Rows in
        a group with the same value in the ``family`` column are therefore averaged into one row.
        """
        ship_library(df.sparkSession)
        rollup_keys = [_group_key(by[:length]) for length in range(len(by), -1, -1)]
        points = stage(
            _build_feature_vectors(
                df, array(*rollup_keys).alias("keys"), features, family
            )
        )
        members = points.select(explode("keys").alias("cohort"), "x")
        cohorts = checkpoint(_assign_cohorts(points, min_group_rows))
        min_stds = np.array([feature.least_spread for feature in features.values()])

        estimates = checkpoint(
            _starts(members, min_stds).join(cohorts, "cohort", "left_semi")
        )
        for _ in range(MAX_STEPS):
            estimates = checkpoint(
                _update_estimates(members, estimates, min_stds, reweighting=False)
            )
            if estimates.where(col("change") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
                break
        best_estimate = min_by(struct("*"), struct("log_determinant", "start")).alias(
            "best"
        )
        raw_estimates = checkpoint(
            estimates.groupBy("cohort").agg(best_estimate).select("best.*")
        )
        reweighted = _update_estimates(
            members, raw_estimates, min_stds, reweighting=True
        )
        group_estimates = cohorts.join(reweighted, "cohort").select(
            "group", "centre", "whitener"
        )
        return cls(features, tuple(by), checkpoint(group_estimates))

    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add or replace ``distance``, the squared Mahalanobis distance (null if no estimate)."""
        temp_cols = [
            unique_column_name(df, stem)
            for stem in ("group", "centre", "whitener", "x")
        ]
        group, centre, whitener, x = temp_cols
        distance = _squared_mahalanobis(len(self.features), x, centre, whitener)
        keyed = df.withColumns(
            {group: _group_key(self.by), x: array(*_feature_columns(self.features))}
        )
        joined = join_lookup(keyed, self.estimates.toDF(group, centre, whitener), group)
        return joined.withColumn("distance", distance).drop(*temp_cols)


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, log_half = dof / 2, math.log(value / 2)
    powers = (shape + n for n in range(int(value) + 100))
    return sum(
        math.exp(power * log_half - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        too_low = chi_squared_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _group_key(columns: Sequence[str]) -> Column:
    parts = (part for name in columns for part in (col(name).isNull(), col(name)))
    return xxhash64(lit(len(columns)), *parts)


def _feature_columns(features: Mapping[str, Feature]) -> list[Column]:
    return [expr(feature.expression).cast("double") for feature in features.values()]


def _build_feature_vectors(
    df: DataFrame, keys: Column, features: Mapping[str, Feature], family: str | None
) -> DataFrame:
    """Return ``keys`` and the feature vector ``x`` per row, or averaged per group and family."""
    if family is None:
        return df.select(keys, array(*_feature_columns(features)).alias("x"))
    means = array(*map(avg, _feature_columns(features))).alias("x")
    return df.groupBy(keys, col(family).alias("family")).agg(means).drop("family")


def _squared_mahalanobis(n_features: int, x: str, centre: str, whitener: str) -> Column:
    """Return the squared norm of ``whitener @ (x - centre)`` for a flat lower-triangular matrix."""
    coordinates = (
        " + ".join(
            f"{whitener}[{i * n_features + j}] * ({x}[{j}] - {centre}[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in coordinates))


def _assign_cohorts(points: DataFrame, min_group_rows: int) -> DataFrame:
    """Map each ``group`` to the ``cohort`` whose rows are used to fit its estimate."""
    candidates = (
        points.groupBy("keys")
        .count()
        .selectExpr("keys[0] AS group", "count", "posexplode(keys) AS (width, cohort)")
    )
    sizes = candidates.groupBy("cohort").agg(F.sum("count").alias("size"))
    return (
        candidates.join(sizes.where(col("size") >= min_group_rows), "cohort")
        .groupBy("group")
        .agg(min_by("cohort", "width").alias("cohort"))
    )


def _starts(members: DataFrame, min_stds: np.ndarray) -> DataFrame:
    values = [col("x")[i] for i in range(len(min_stds))]
    means = array(*map(avg, values))
    medians = array(*(percentile_approx(value, 0.5, 200) for value in values))
    scales = [
        F.pow(var_pop(x) + float(min_std) ** 2, -0.5)
        for x, min_std in zip(values, min_stds)
    ]
    diagonal = (
        scales[i] if i == j else lit(0.0) for i, j in np.ndindex(2 * min_stds.shape)
    )
    return (
        members.groupBy("cohort")
        .agg(array(means, medians).alias("centres"), array(*diagonal).alias("whitener"))
        .selectExpr("cohort", "posexplode(centres) AS (start, centre)", "whitener")
        .withColumn("log_determinant", lit(math.inf))
    )


def _update_estimates(
    members: DataFrame, estimates: DataFrame, min_stds: np.ndarray, reweighting: bool
) -> DataFrame:
    """Refit each estimate on the closest half of its cohort, or on all inliers when reweighting."""
    n_features = len(min_stds)
    upper = np.triu_indices(n_features)
    values = [f"x[{i}]" for i in range(n_features)]
    moments = ["1D", *values, *(f"{values[i]} * {values[j]}" for i, j in zip(*upper))]
    fraction = _REWEIGHTING_QUANTILE if reweighting else _SUPPORT_FRACTION
    cutoff = chi_squared_quantile(fraction, n_features)
    # Correct for the variance lost by truncating a normal distribution at the cutoff.
    consistency_factor = fraction / chi_squared_cdf(cutoff, n_features + 2)

    def estimate_from_bins(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        sums = bins["sums"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
        counts = sums[:, 0]
        n_support = min(
            (counts.sum() + n_features + 1) * _SUPPORT_FRACTION, counts.sum()
        )
        if reweighting:
            n_support = max(n_support, counts[bins["shell"].to_numpy() < 0].sum())
        means = (
            np.clip((n_support - np.cumsum(counts)) / counts + 1, 0, 1)
            @ sums
            / n_support
        )
        centre = means[1 : n_features + 1]
        second_moments = np.zeros((n_features, n_features))
        second_moments[upper] = second_moments.T[upper] = means[n_features + 1 :]
        covariance = consistency_factor * (
            second_moments - np.outer(centre, centre)
        ) + np.diag(min_stds**2)
        log_determinant = np.linalg.slogdet(covariance).logabsdet
        (row,) = bins.select(["cohort", "start", "log_determinant"])[:1].to_pylist()
        row |= {
            "centre": centre,
            "whitener": np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
            "log_determinant": log_determinant,
            "change": abs(row["log_determinant"] - log_determinant),
        }
        return pa.Table.from_pylist([row], _ESTIMATE_SCHEMA)

    relative_distance = (
        1 + _squared_mahalanobis(n_features, "x", "centre", "whitener")
    ) / (1 + cutoff)
    distance_bin = floor(log(relative_distance) * _BINS_PER_LOG_UNIT).alias("shell")
    return (
        join_lookup(members, estimates, "cohort")
        .where("start IS NOT NULL")
        .groupBy("cohort", "start", "log_determinant", distance_bin)
        .agg(array(*(F.sum(expr(moment)) for moment in moments)).alias("sums"))
        .groupBy("cohort", "start")
        .applyInArrow(estimate_from_bins, from_arrow_schema(_ESTIMATE_SCHEMA))
    )
