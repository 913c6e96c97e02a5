"""Feature drift between a baseline population and the current one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, greatest, lit, try_divide

from riskmill.operators.columns import add_missing_keys, stack_columns
from riskmill.operators.quantiles import order_statistics

_BINS = 10
_DECILE_POSITIONS = {
    f"cut_{k}": f"({k} * n + {_BINS - 1}) DIV {_BINS}" for k in range(1, _BINS)
}
# Keeps the logarithm finite when a bin is empty in one population.
_MIN_BIN_SHARE = 0.0001


def compute_deciles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and the nine exact deciles for each column with at least one value."""
    return order_statistics(df, columns, _DECILE_POSITIONS)


def with_decile_bins(
    long_df: DataFrame, baseline: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``bin`` to unpivoted rows: the number of baseline deciles below the value."""
    # Safe to broadcast: there is only one row of deciles per column.
    deciles = broadcast(compute_deciles(baseline, columns))
    bin_index = expr(
        " + ".join(f"int({decile} < value)" for decile in _DECILE_POSITIONS)
    )
    return (
        long_df.join(deciles, "column_name", "left")
        .withColumn("bin", bin_index)
        .drop(*_DECILE_POSITIONS)
    )


def population_stability(
    df: DataFrame, columns: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute each column's population stability index (``psi``) and baseline and current means.

    ``df`` should be materialized. Values are binned at the baseline's exact deciles, with a
    separate bin for nulls. As a rule of thumb, a PSI under 0.1 is stable, and one over 0.25 calls
    for retraining.
    """
    df = df.withColumn("in_baseline", is_baseline)
    long_df = stack_columns(df, columns, ["in_baseline"])
    window = Window.partitionBy("column_name")

    def bin_share(count_col: str) -> Column:
        return greatest(
            try_divide(count_col, F.sum(count_col).over(window)), lit(_MIN_BIN_SHARE)
        )

    bin_stats = (
        with_decile_bins(long_df, df.filter("in_baseline"), columns)
        .groupBy("column_name", "bin")
        .agg(
            expr("count_if(in_baseline) AS baseline_rows"),
            expr("count_if(NOT in_baseline) AS current_rows"),
            expr("count(IF(in_baseline, value, NULL)) AS baseline_values"),
            expr("count(IF(in_baseline, NULL, value)) AS current_values"),
            expr("sum(IF(in_baseline, double(value), NULL)) AS baseline_sum"),
            expr("sum(IF(in_baseline, NULL, double(value))) AS current_sum"),
        )
        .withColumns(
            {
                "expected": bin_share("baseline_rows"),
                "observed": bin_share("current_rows"),
            }
        )
    )
    report = bin_stats.groupBy("column_name").agg(
        expr(
            "IF(sum(baseline_values) > 0 AND sum(current_rows) > 0,"
            " sum((observed - expected) * ln(observed / expected)), NULL) AS psi"
        ),
        expr("try_divide(sum(baseline_sum), sum(baseline_values)) AS baseline_mean"),
        expr("try_divide(sum(current_sum), sum(current_values)) AS current_mean"),
    )
    return add_missing_keys(report, "column_name", columns)
