"""Feature selection metrics: information value and pairwise correlation."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, get, lit, max_by, when

from riskmill.operators.columns import stack_columns
from riskmill.operators.drift import compute_deciles
from riskmill.runtime import checkpoint, ship_library
from riskmill.schema import LABEL, quoted

RARE_PERCENT = 1

_PAIR_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_PAIR_RANGES = ("least_x", "least_y", "most_x", "most_y")


def information_values(
    labeled: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute the ``information_value`` and number of non-empty ``bins`` per ``column_name``.

    Expects materialized, labeled rows. Numeric columns are binned by decile. Each category is a
    bin, but rare ones share one. Nulls get their own bin. Class counts are smoothed by adding 0.5.
    """
    class_counts = [
        expr(f"count_if({LABEL} = 1) AS bad"),
        expr(f"count_if({LABEL} = 0) AS good"),
    ]
    is_rare = (
        f"value IS NOT NULL AND 100 * (bad + good) < {RARE_PERCENT * labeled.count()}"
    )
    categorical_bins = (
        stack_columns(labeled, categorical_columns, [LABEL])
        .groupBy("column_name", "value")
        .agg(*class_counts)
        .groupBy(
            "column_name", expr(f"struct({is_rare}, IF({is_rare}, NULL, value)) AS bin")
        )
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    window = Window.partitionBy("column_name")
    shares = {
        n: (col(n) + 0.5) / F.sum(col(n) + 0.5).over(window) for n in ("bad", "good")
    }
    return (
        _numeric_bin_counts(labeled, numeric_columns)
        .union(categorical_bins.drop("bin"))
        .withColumns(shares)
        .groupBy("column_name")
        .agg(
            expr("int(count(*)) AS bins"),
            expr("sum((good - bad) * ln(good / bad)) AS information_value"),
        )
    )


def most_correlated_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the most correlated feature and its absolute correlation for each ``column_name``.

    Expects materialized rows. Each pair uses the rows where both values are finite, and is skipped
    if either is constant there. Tasks aggregate all pairs with matrix products, so shuffle size
    does not grow with their row count.
    """
    doubles = (f"double({quoted(name)})" for name in columns)
    finite = (f"IF(abs({value}) < double('inf'), {value}, NULL)" for value in doubles)
    values = df.selectExpr(*(f"{value} AS value_{i}" for i, value in enumerate(finite)))
    # Center on the mean to reduce precision loss in the sums of squares.
    means = np.array(values.agg(*map(avg, values.columns)).first(), float)
    schema = "i long, j long, " + ", ".join(
        f"{name} double" for name in _PAIR_SUMS + _PAIR_RANGES
    )
    ship_library(df.sparkSession)
    pair_stats = (
        values.mapInArrow(lambda batches: _sum_pairs(batches, means), schema)
        .groupBy("i", "j")
        .agg(
            *(F.sum(name).alias(name) for name in _PAIR_SUMS),
            expr(
                "min(least_x) < max(most_x) AND min(least_y) < max(most_y) AS both_vary"
            ),
        )
        .filter("both_vary AND i != j")
    )
    denominator_sql = (
        "sqrt(greatest(xx - x * x / n, 0)) * sqrt(greatest(yy - y * y / n, 0))"
    )
    abs_corr = expr(f"abs(try_divide(xy - x * y / n, {denominator_sql}))")
    x_name, y_name = (get(lit(list(columns)), col(index).cast("int")) for index in "ij")
    return checkpoint(
        pair_stats.groupBy(x_name.alias("column_name")).agg(
            F.max(when(abs_corr > 1, 1.0).otherwise(abs_corr)).alias("max_correlation"),
            max_by(y_name, abs_corr).alias("closest_feature"),
        )
    )


def _numeric_bin_counts(labeled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``bad`` and ``good`` rows in each non-empty bin, vectorized per column."""
    deciles = compute_deciles(labeled, columns)
    bin_edges = {name: edges for name, *edges in deciles.collect()}
    dtype = deciles.dtypes[-1][1]
    cast_exprs = (
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" for name in columns
    )
    schema = "column_name string, bin long, bad long, good long"
    ship_library(labeled.sparkSession)
    return (
        labeled.selectExpr(f"int({LABEL})", *cast_exprs)
        .mapInArrow(lambda batches: _count_bins(batches, columns, bin_edges), schema)
        .groupBy("column_name", "bin")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .drop("bin")
    )


def _count_bins(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    bin_edges: Mapping[str, list],
) -> Iterator[pa.RecordBatch]:
    """Count the rows of each class per column and non-empty bin. Nulls go in the last bin."""
    null_bin = max(map(len, bin_edges.values()), default=0) + 1
    counts = np.zeros((len(columns), 2 * (null_bin + 1)), np.int64)
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for name, column, column_counts in zip(columns, batch.columns[1:], counts):
            bins = np.searchsorted(
                bin_edges.get(name, []), np.asarray(column.fill_null(0))
            )
            bins[np.asarray(column.is_null()) | (name not in bin_edges)] = null_bin
            column_counts += np.bincount(
                2 * bins + labels, minlength=len(column_counts)
            )
    good, bad = counts[:, ::2], counts[:, 1::2]
    non_empty = column_indices, bins = np.nonzero(good + bad)
    names = pa.array(columns, pa.string()).take(column_indices)
    yield pa.record_batch(
        {
            "column_name": names,
            "bin": bins,
            "bad": bad[non_empty],
            "good": good[non_empty],
        }
    )


def _sum_pairs(
    batches: Iterator[pa.RecordBatch], means: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate sums and value ranges per column pair, over rows where both are non-null.

    Ranges only serve to detect constants, so they stop updating once they span two values.
    """
    shape = len(means), len(means)
    n, x, xx, xy = np.zeros((4, *shape))
    mins = np.full(shape, np.inf)
    maxs = np.full(shape, -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        centered = np.where(is_valid, values - means[:, None], 0)
        weights = is_valid.T.astype(float)
        n += weights.T @ weights
        x += centered @ weights
        xx += centered**2 @ weights
        xy += centered @ centered.T
        maybe_constant = mins >= maxs
        for j in np.flatnonzero(maybe_constant.any(0)):
            pairs = maybe_constant[:, j], j
            pair_values = values[maybe_constant[:, j]][:, is_valid[j]]
            mins[pairs] = np.fmin(
                mins[pairs], np.fmin.reduce(pair_values, 1, initial=np.inf)
            )
            maxs[pairs] = np.fmax(
                maxs[pairs], np.fmax.reduce(pair_values, 1, initial=-np.inf)
            )
    matrices = [*np.indices(shape), n, x, x.T, xx, xx.T, xy, mins, mins.T, maxs, maxs.T]
    yield pa.record_batch(
        [m.ravel() for m in matrices], ["i", "j", *_PAIR_SUMS, *_PAIR_RANGES]
    )
