"""Cleaning rules for the six sources.

Each rule skips absent columns and passes unrelated ones through, so a source may have extra
columns, and a caller may drop those it does not need before cleaning. For every source, column
names are trimmed and NaN is converted to null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from riskmill.functions import codes
from riskmill.functions.money import LENIENT, STRICT, ZERO_FILL, MoneyRule
from riskmill.functions.text import is_unreadable_sql, reading_sql, text_sql
from riskmill.operators.columns import (
    drop_columns,
    nan_to_null,
    existing_columns,
    trim_headers,
)
from riskmill.operators.quantiles import fill_with_medians
from riskmill.schema import CREDIT_HISTORY, CUSTOMER, FINANCIALS, LOANS, literal

NOISE_COLUMNS = ("random_noise_1",)
HISTORY_MEASURES = tuple(CREDIT_HISTORY.columns)[1:]


class ValidationResult(NamedTuple):
    """Accepted rows and raw quarantined rows, with unparseable values in an ``unreadable`` map."""

    accepted: DataFrame
    quarantined: DataFrame


def tidy(table: DataFrame) -> DataFrame:
    """Trim column names and convert NaN to null. Applied to every source."""
    return nan_to_null(trim_headers(table))


def standardize_categories(table: DataFrame, lookup: codes.Lookup) -> DataFrame:
    """Apply a category lookup to its column, if present."""
    if lookup.column not in table.columns:
        return table
    return table.withColumn(lookup.column, lookup.standardized())


def parse_money_columns(
    table: DataFrame, columns: Sequence[str], rule: MoneyRule
) -> ValidationResult:
    """Parse money strings into numbers and quarantine rows with an unparseable amount."""
    dtypes = dict(table.dtypes)
    text_cols = [name for name in columns if dtypes.get(name, "double") != "double"]
    if not text_cols:
        empty_df = table.limit(0).selectExpr(
            "*", "CAST(NULL AS map<string, string>) AS unreadable"
        )
        return ValidationResult(table, empty_df)
    # Strip and parse in separate projections so they compile to methods the JVM can optimize.
    stripped = {
        f"_bare_{i}": expr(rule.bare_sql(name)) for i, name in enumerate(text_cols)
    }
    parsed = table.withColumns(stripped).withColumns(
        {name: expr(reading_sql(name)) for name in stripped}
    )
    # explode() blocks predicate pushdown, which would otherwise parse the amounts more than once.
    with_amounts = parsed.withColumn("_amounts", explode(array(array(*stripped)))).drop(
        *stripped
    )
    is_invalid = expr(
        " OR ".join(is_unreadable_sql(f"_amounts[{i}]") for i in range(len(text_cols)))
    )
    amounts = {name: expr(f"_amounts[{i}]") for i, name in enumerate(text_cols)}
    entries = ", ".join(
        f"struct({literal(n)} AS name, {text_sql(n)} AS text)" for n in text_cols
    )
    errors_sql = f"filter(array({entries}), (_, index) -> {is_unreadable_sql('_amounts[index]')})"
    return ValidationResult(
        accepted=with_amounts.filter(~is_invalid).withColumns(amounts).drop("_amounts"),
        quarantined=with_amounts.filter(is_invalid).selectExpr(
            "* EXCEPT (_amounts)", f"map_from_entries({errors_sql}) AS unreadable"
        ),
    )


def clean_applications(applications: DataFrame) -> DataFrame:
    """Drop the noise column and standardize the account status."""
    return standardize_categories(
        drop_columns(tidy(applications), NOISE_COLUMNS), codes.ACCOUNT_STATUS
    )


def clean_demographics(
    demographics: DataFrame, fill_by: Sequence[str] | None
) -> DataFrame:
    """Parse income and standardize employment.

    Missing employment lengths are imputed with the ``fill_by`` group median; None skips imputation.
    """
    cleaned = standardize_categories(tidy(demographics), codes.EMPLOYMENT)
    if "annual_income" in cleaned.columns:
        cleaned = cleaned.withColumn("annual_income", LENIENT.amount("annual_income"))
    return _impute_if_grouped(cleaned, ["employment_length"], fill_by)


def clean_financials(financials: DataFrame) -> ValidationResult:
    """Parse the amounts using the strict rule."""
    renamed = tidy(financials).withColumnRenamed(FINANCIALS.key, CUSTOMER)
    return parse_money_columns(renamed, FINANCIALS.money, STRICT)


def clean_loans(loans: DataFrame) -> ValidationResult:
    """Parse the amount using the strict rule and standardize the loan type."""
    accepted, quarantined = parse_money_columns(tidy(loans), LOANS.money, STRICT)
    return ValidationResult(
        standardize_categories(accepted, codes.LOAN_TYPE), quarantined
    )


def clean_loans_for_analysts(loans: DataFrame) -> ValidationResult:
    """Clean loans for analysts: missing amounts become 0 and unknown loan types become null."""
    accepted, quarantined = parse_money_columns(tidy(loans), LOANS.money, ZERO_FILL)
    return ValidationResult(
        standardize_categories(accepted, codes.ANALYST_LOAN_TYPE), quarantined
    )


def clean_credit_history(
    history: DataFrame, fill_by: Sequence[str] | None
) -> DataFrame:
    """Impute missing measures with the ``fill_by`` group median; None skips imputation."""
    renamed = tidy(history).withColumnRenamed(CREDIT_HISTORY.key, CUSTOMER)
    return _impute_if_grouped(renamed, HISTORY_MEASURES, fill_by)


def _impute_if_grouped(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] | None
) -> DataFrame:
    return (
        table
        if by is None
        else fill_with_medians(table, existing_columns(table, columns), by)
    )
