"""Column and reshaping helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskmill.schema import literal, quoted, require_columns


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def drop_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop columns. Missing columns are ignored, or raise an error if ``strict``."""
    if strict:
        require_columns(df, columns, "Dropping")
    return df.drop(*columns)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip the whitespace that spreadsheets leave around column names."""
    trimmed = [name.strip() for name in df.columns]
    return df if trimmed == df.columns else df.toDF(*trimmed)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns with SQL expressions evaluated against the original values."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Convert NaN to null, since Spark's aggregates treat NaN as a number."""
    float_cols = (name for name, dtype in df.dtypes if dtype in ("double", "float"))
    return replace_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_cols}
    )


def fill_missing(df: DataFrame, fill_exprs: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to double and fill null and NaN with the given SQL expressions."""
    doubles = {name: f"nanvl(double({quoted(name)}), NULL)" for name in fill_exprs}
    return replace_columns(
        df, {n: f"coalesce({doubles[n]}, {fill_exprs[n]})" for n in fill_exprs}
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, keeping ``id_cols``."""
    structs = (
        f"struct({literal(name)} AS column_name, {quoted(name)} AS value)"
        for name in columns
    )
    return df.selectExpr(*map(quoted, id_cols), f"inline(array({', '.join(structs)}))")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    records = pa.array(list(rows), to_arrow_type(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)


def add_missing_keys(report: DataFrame, key_col: str, keys: Sequence[str]) -> DataFrame:
    """Add a null-filled row to ``report`` for each of ``keys`` missing from ``key_col``."""
    keys_df = create_small_dataframe(
        report.sparkSession, ((key,) for key in keys), f"{key_col} string"
    )
    return keys_df.join(report, key_col, "left")


def aggregate_into_bins(
    df: DataFrame,
    by: Sequence[str],
    bin_index: Column,
    bin_range: range,
    **aggs: Column,
) -> DataFrame:
    """Aggregate ``df`` into a fixed range of numbered bins, including empty bins.

    Returns ``by``, the bin index as ``cell``, and ``aggs``, which are null for empty bins.
    ``collect_list`` runs after aggregation, when each group has at most ``len(bin_range)`` rows.
    """
    aggregated = df.groupBy(*by, bin_index.cast("int").alias("cell")).agg(
        struct(*(agg.alias(name) for name, agg in aggs.items())).alias("measures")
    )
    return (
        aggregated.groupBy(*by)
        .agg(expr("map_from_entries(collect_list(struct(cell, measures))) AS filled"))
        .selectExpr("*", f"explode(sequence({bin_range[0]}, {bin_range[-1]})) AS cell")
        .selectExpr(*by, "cell", *(f"filled[cell].{name} AS {name}" for name in aggs))
    )
