"""Standardized and ratio features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode, try_divide

from riskmill.operators.columns import replace_columns
from riskmill.schema import literal, quoted

# Numerator and denominator of each affordability ratio.
AFFORDABILITY_RATIOS = {
    "income_vs_regional": ("annual_income", "regional_median_income"),
    "rent_affordability": ("monthly_income", "regional_median_rent"),
    "debt_burden": ("total_debt_amount", "annual_income"),
}


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with a mean and scale per feature; an all-null feature has a mean of None.

    Unlike MLlib's scaler, it divides by the population standard deviation, or 1 for a constant.
    """

    means: Mapping[str, float | None]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and scale of all ``columns`` in one pass."""
        # Rounding can give a constant a tiny standard deviation, so detect constants by range.
        varies_sql = "min(value) < max(value)"
        # Unpivoting and grouping by column index is much faster than by name.
        stacked = df.select(
            posexplode(array(*map(quoted, columns))).alias("column", "value")
        )
        moments = stacked.groupBy("column").agg(
            expr(f"IF({varies_sql}, avg(value), min(value)) AS mean"),
            expr(f"IF({varies_sql}, stddev_pop(value), 1) AS scale"),
        )
        means = dict.fromkeys(columns)
        scales = dict.fromkeys(columns, 1.0)
        for index, mean, scale in moments.collect():
            means[columns[index]], scales[columns[index]] = mean, scale or 1.0
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with ``(value - mean) / scale``."""
        scaled_exprs = {
            name: f"(double({quoted(name)}) - {literal(mean)}) / {literal(self.scales[name])}"
            for name, mean in self.means.items()
        }
        return replace_columns(df, scaled_exprs)


def with_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]] = AFFORDABILITY_RATIOS
) -> DataFrame:
    """Add a column per ratio, which is null where an input is missing or the denominator is 0."""
    return df.withColumns(
        {name: try_divide(*operands) for name, operands in ratios.items()}
    )
