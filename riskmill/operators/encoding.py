"""Label encoding for categorical columns. The vocabulary is a DataFrame, so it can be any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from riskmill.operators.ordering import running_totals, windowed_totals
from riskmill.operators.skew import join_lookup
from riskmill.runtime import checkpoint, fits_broadcast
from riskmill.schema import literal, quoted

VOCABULARY_SCHEMA = "column_name string, category string, code int"

# Missing values are encoded as a separate category with this name.
MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1

_CATEGORIES_PER_WINDOW = 100_000


def encoded_name(name: str) -> str:
    """Return the encoded column's name for categorical column ``name``."""
    return f"{name}_encoded"


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct values, in code point order."""
    if not columns:
        return df.sparkSession.createDataFrame([], VOCABULARY_SCHEMA)
    stack_args = ", ".join(
        f"{literal(name)}, {_category_sql(name)}" for name in columns
    )
    categories = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
    )
    distinct = checkpoint(categories.distinct())
    totals_fn = (
        windowed_totals
        if distinct.count() <= _CATEGORIES_PER_WINDOW
        else running_totals
    )
    numbered = totals_fn(distinct, ["column_name"], ["category"], place=lit(1))
    return numbered.selectExpr(
        "column_name", "category", "int(place_so_far - 1) AS code"
    )


def encode(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace categorical columns with codes from a materialized vocabulary, or -1 if unseen.

    Broadcasting is decided per column, so a free-text column does not force the others to shuffle.
    """
    can_broadcast = dict(
        vocabulary.groupBy("column_name").agg(fits_broadcast()).collect()
    )
    for name in columns:
        lookup = vocabulary.filter(col("column_name") == name).selectExpr(
            "category AS _category", "code AS _code"
        )
        keyed = df.selectExpr("*", f"{_category_sql(name)} AS _category")
        if can_broadcast.get(name, True):
            joined = keyed.join(broadcast(lookup), "_category", "left")
        else:
            joined = join_lookup(keyed, lookup, "_category")
        code = coalesce("_code", lit(UNSEEN_CODE))
        df = joined.withColumn(encoded_name(name), code).drop(
            name, "_category", "_code"
        )
    return df


def _category_sql(name: str) -> str:
    return f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')"
