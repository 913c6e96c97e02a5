"""Convert raw cells to typed records, using the same rules for every file format.

Each record has its source's columns, the raw ``record_text`` and a ``record_fault``, which is
null for valid records and otherwise holds the reason for quarantine.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskmill.functions.money import STRICT
from riskmill.functions.text import (
    cast_matching_sql,
    figure_reading_sql,
    transform_values_sql,
    is_blank_sql,
    is_unreadable_sql,
    number_sql,
)
from riskmill.operators.columns import replace_columns
from riskmill.schema import Source, literal, quoted

RECORD_TEXT = "record_text"
RECORD_FAULT = "record_fault"

# Placeholders that senders use for missing values in CSV fields and spreadsheet cells.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_INTEGER_PATTERN = "[+-]?[0-9]+"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def replace_null_tokens(df: DataFrame, source: Source) -> DataFrame:
    """Replace string values that match ``NULL_TOKENS`` with null."""
    tokens = ", ".join(map(literal, NULL_TOKENS))
    columns = list(map(quoted, source.columns))
    values_sql = transform_values_sql(
        columns, lambda text: f"IF({text} IN ({tokens}), NULL, {text})"
    )
    return _apply_conversions(df, values_sql, {}, _value_references(source.columns))


def flag_faults(df: DataFrame, faults: Mapping[str, str]) -> DataFrame:
    """Flag each record with the first fault whose SQL condition is true, unless already flagged."""
    return replace_columns(df, {RECORD_FAULT: _first_fault_sql(faults)})


def convert_cells(df: DataFrame, source: Source) -> DataFrame:
    """Cast string columns to the source's types, and flag records that fail conversion."""
    for dtype in dict.fromkeys(source.columns.values()):
        names = [name for name in source.columns if source.columns[name] == dtype]
        if dtype == "double":
            parsed_sql = transform_values_sql(
                list(map(quoted, names)), figure_reading_sql
            )
            df = _parse_numeric_columns(df, names, parsed_sql, "a number")
        elif dtype != "string":
            df = _cast_columns(df, names, dtype)
    return df


def convert_amounts(df: DataFrame, source: Source) -> DataFrame:
    """Strictly parse the source's money columns, and flag records with an unparseable amount."""
    if not source.money:
        return df
    return _parse_numeric_columns(
        df, source.money, STRICT.readings_sql(source.money), "an amount"
    )


def require_elements(df: DataFrame, source: Source) -> DataFrame:
    """Flag XML records with missing elements or blank non-string values; null out empty strings."""
    faults, string_exprs = {}, {}
    for name, dtype in source.columns.items():
        faults[f"{name} is absent"] = f"{quoted(name)} IS NULL"
        if dtype == "string":
            string_exprs[name] = f"nullif({quoted(name)}, '')"
        else:
            faults[f"{name} is empty"] = is_blank_sql(quoted(name))
    return replace_columns(flag_faults(df, faults), string_exprs)


def _cast_columns(df: DataFrame, names: Sequence[str], dtype: str) -> DataFrame:
    cast = partial(cast_matching_sql, pattern=_TYPE_PATTERNS[dtype], data_type=dtype)
    refs = _value_references(names)
    faults = {
        f"{name} is not of type {dtype}": f"{refs[name]} IS NULL AND {quoted(name)} IS NOT NULL"
        for name in names
    }
    return _apply_conversions(
        df, transform_values_sql(list(map(quoted, names)), cast), faults, refs
    )


def _parse_numeric_columns(
    df: DataFrame, names: Sequence[str], parsed_sql: str, type_label: str
) -> DataFrame:
    refs = _value_references(names)
    faults = {
        f"{name} is not {type_label}": is_unreadable_sql(refs[name]) for name in names
    }
    return _apply_conversions(
        df, parsed_sql, faults, {name: number_sql(refs[name]) for name in names}
    )


def _value_references(names: Iterable[str]) -> dict[str, str]:
    return {name: f"_values[{index}]" for index, name in enumerate(names)}


def _apply_conversions(
    df: DataFrame,
    values_sql: str,
    faults: Mapping[str, str],
    column_exprs: Mapping[str, str],
) -> DataFrame:
    """Parse once into a temporary ``_values`` array used by ``faults`` and ``column_exprs``."""
    parsed_df = df.selectExpr("*", f"{values_sql} AS _values")
    return replace_columns(
        parsed_df, {**column_exprs, RECORD_FAULT: _first_fault_sql(faults)}
    ).drop("_values")


def _first_fault_sql(faults: Mapping[str, str]) -> str:
    reasons = (
        f"IF({condition}, {literal(reason)}, NULL)"
        for reason, condition in faults.items()
    )
    return f"coalesce({', '.join([RECORD_FAULT, *reasons])})"
