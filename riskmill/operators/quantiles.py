"""Exact medians and other order statistics, without sorting or collecting a column.

Spark's ``median`` holds all distinct values of a group in one task. Here each pass builds a
histogram with a bounded number of buckets, finds the bucket containing the target rank, and
restricts the next pass to that bucket. Tasks shuffle counts rather than rows, so group size and
the number of ties do not matter. Most columns converge after two passes, and none needs more
than five.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr, get, lit

from riskmill.operators.columns import fill_missing, nan_to_null
from riskmill.runtime import broadcast_if_small, checkpoint
from riskmill.schema import BATCH, literal, quoted

# Log-scale buckets 0.4% wide, so the value range need not be known in advance. The logarithm
# of the smallest positive double is just above -745.
_INITIAL_BUCKET_SQL = (
    "IF(value = 0, 0, floor(signum(value) * (ln(abs(double(value))) + 745) * 256))"
)
_REFINED_BUCKET_SQL = "floor((value - low) / (high - low) * 65536)"

_FEW_SEARCHES = 5000
_MIN_ROWS_FOR_BUCKETING = 200
_ROWS_PER_WINDOW = 100_000

_MIDDLE_POSITIONS = {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"}


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ascending positions of each column, per ``by`` group.

    ``positions`` maps an output name to a SQL expression over ``n``, the number of values that
    are neither null nor NaN, and over the ``by`` columns; positions are 1-based. Returns one
    row per group and ``column_name`` that has a value at any of the positions. The ``by``
    columns must not be null.
    """
    series_keys = [*by, "column"]
    search_keys = [*series_keys, "target", "position"]
    targets_sql = (
        f"array({', '.join(f'bigint({position})' for position in positions.values())})"
    )
    initial_histogram = (
        _histogram(
            _values(df, dict(enumerate(columns)), by), series_keys, _INITIAL_BUCKET_SQL
        )
        .withColumn("n", F.sum("size").over(Window.partitionBy(*series_keys)))
        .selectExpr("*", f"posexplode({targets_sql}) AS (target, position)")
    )
    searches = _select_target_buckets(initial_histogram, series_keys)
    is_small = True
    while True:
        searches, pending_columns, is_small = _materialize_searches(searches, is_small)
        if not pending_columns:
            break
        pending = searches.filter("low < high")
        in_range = (
            _values(df, {index: columns[index] for index in pending_columns}, by)
            .join(
                broadcast(pending) if is_small else broadcast_if_small(pending),
                series_keys,
            )
            .filter("value >= low AND value <= high")
        )
        refined = _select_target_buckets(
            _histogram(in_range, search_keys, _REFINED_BUCKET_SQL), series_keys
        )
        searches = searches.filter("low = high").union(refined)
    agg_exprs = (
        f"max(IF(target = {i}, low, NULL)) AS {name}"
        for i, name in enumerate(positions)
    )
    column_name = get(lit(list(columns)), col("column")).alias("column_name")
    # Coalesce small results to one partition so grouping here and in the caller needs no shuffle.
    searches = searches.coalesce(1) if is_small else searches
    return searches.groupBy(*by, column_name).agg(*map(expr, agg_exprs))


def medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median`` per group and ``column_name``, averaging two middle values."""
    return order_statistics(df, columns, _MIDDLE_POSITIONS, by).selectExpr(
        *by, "column_name", "IF(lower = upper, lower, lower / 2 + upper / 2) AS median"
    )


def median_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column over all rows, or None if it has no values."""
    column_medians = dict(medians(df, columns).collect()) if columns else {}
    return {name: column_medians.get(name) for name in columns}


def fill_with_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute each null or NaN in ``columns`` with that column's median within its ``by`` group.

    A few large groups, such as batches, are never shuffled. Many small ones, such as deliveries,
    are shuffled once and get their medians from a window function.
    """
    if not (by and columns):
        column_medians = median_values(df, columns)
        return fill_missing(
            df, {name: literal(median) for name, median in column_medians.items()}
        )
    if list(by) != [BATCH] and _groups_are_small(df, by):
        window = f"OVER (PARTITION BY {', '.join(map(quoted, by))})"
        return fill_missing(
            nan_to_null(df), {n: f"median({quoted(n)}) {window}" for n in columns}
        )
    exprs = (
        f"max(IF(column_name = {literal(name)}, median, NULL))" for name in columns
    )
    fills = (
        medians(df, columns, by)
        .groupBy(*by)
        .agg(expr(f"array({', '.join(exprs)}) _fills"))
    )
    joined = df.join(broadcast_if_small(fills), list(by), "left")
    filled = fill_missing(
        joined, {name: f"_fills[{index}]" for index, name in enumerate(columns)}
    )
    return filled.selectExpr(*map(quoted, df.columns))


def _materialize_searches(
    searches: DataFrame, try_collect: bool
) -> tuple[DataFrame, set[int], bool]:
    """Materialize a pass; return its searches, pending column indices and whether it is small.

    Small results are collected in one job; checkpointing and measuring them would take three.
    """
    if try_collect:
        collected = searches.limit(_FEW_SEARCHES + 1).toArrow()
        if len(collected) <= _FEW_SEARCHES:
            pending = {
                row["column"]
                for row in collected.to_pylist()
                if row["low"] < row["high"]
            }
            return (
                searches.sparkSession.createDataFrame(collected, searches.schema),
                pending,
                True,
            )
    checkpointed = checkpoint(searches)
    return (
        checkpointed,
        set(checkpointed.filter("low < high").agg(collect_set("column")).first()[0]),
        False,
    )


def _groups_are_small(df: DataFrame, by: Sequence[str]) -> bool:
    """Check that the average group is too small to gain from bucketing and each fits in a task."""
    is_small_sql = (
        f"avg(count) <= {_MIN_ROWS_FOR_BUCKETING} AND max(count) <= {_ROWS_PER_WINDOW}"
    )
    return bool(df.groupBy(*by).count().selectExpr(is_small_sql).first()[0])


def _values(df: DataFrame, columns: Mapping[int, str], by: Sequence[str]) -> DataFrame:
    """Unpivot columns by index, dropping null and NaN. Indices group and join faster than names."""
    exprs = (
        quoted(columns[i]) if i in columns else "NULL" for i in range(max(columns) + 1)
    )
    stacked = df.selectExpr(
        *by, f"posexplode(array({', '.join(exprs)})) AS (column, value)"
    )
    return stacked.filter("value IS NOT NULL AND NOT isnan(value)")


def _histogram(values: DataFrame, by: Sequence[str], bucket_sql: str) -> DataFrame:
    """Compute each bucket's ``size``, ``low`` and ``high`` values, and the count ``before`` it."""
    bucket_window = Window.partitionBy(*by).orderBy("bucket")
    return (
        values.groupBy(*by, expr(f"{bucket_sql} AS bucket"))
        .agg(
            expr("count(*) AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumn("before", F.sum("size").over(bucket_window) - col("size"))
    )


def _select_target_buckets(
    histogram: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Select the bucket containing each target position; ``low = high`` ends the search."""
    return histogram.filter(
        "position > before AND position <= before + size"
    ).selectExpr(
        *series_keys,
        "target",
        "position - before AS position",
        "IF(position = before + size, high, low) AS low",
        "IF(position = before + 1, low, high) AS high",
    )
