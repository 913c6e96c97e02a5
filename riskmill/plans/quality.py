"""Data-quality reports: source profiles and the effects of cleaning and joins."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskmill.functions import codes
from riskmill.operators import profiling
from riskmill.operators.columns import nan_to_null, stack_columns
from riskmill.operators.master import build_master, rows_per_customer
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CREDIT_HISTORY,
    CUSTOMER,
    DEMOGRAPHICS,
    FINANCIALS,
    GEOGRAPHY,
    LANDING_COLUMNS,
    LOANS,
    SOURCES,
    Source,
)
from riskmill.sources.tables import read_source, read_sources

SourceColumns = tuple[tuple[Source, tuple[str, ...]], ...]

MONEY_COLUMNS: SourceColumns = (
    (DEMOGRAPHICS, ("annual_income",)),
    (FINANCIALS, FINANCIALS.money),
    (LOANS, LOANS.money),
)
CATEGORY_COLUMNS: SourceColumns = (
    (APPLICATIONS, ("account_status_code",)),
    (DEMOGRAPHICS, ("employment_type", "education", "marital_status")),
    (LOANS, ("loan_type", "marketing_campaign", "origination_channel")),
)
MASTER_LOOKUPS = (
    (APPLICATIONS, codes.ACCOUNT_STATUS),
    (DEMOGRAPHICS, codes.EMPLOYMENT),
    (LOANS, codes.LOAN_TYPE),
)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's data type and present and missing counts, per source and batch."""
    profiles = (
        profiling.missing_values(df, _source_columns(df), [BATCH]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in read_sources(spark, data_dir).items()
    )
    return reduce(DataFrame.union, profiles)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish keys from categorical columns."""
    profiles = (
        profiling.estimate_distinct(df, _source_columns(df)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in read_sources(spark, data_dir).items()
    )
    return reduce(DataFrame.union, profiles)


def master_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining after cleaning and joining, per batch and column."""
    master = build_master(read_sources(spark, data_dir))
    return profiling.missing_values(
        master, _source_columns(master), [BATCH]
    ).selectExpr(
        BATCH,
        "column_name",
        "row_count",
        "missing_count AS null_count",
        "table_missing AS total_nulls",
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical column's raw values, including null, and rank them by frequency."""
    unpivoted = _stack_source_columns(
        spark, data_dir, CATEGORY_COLUMNS
    ).withColumnRenamed("value", "raw_value")
    return profiling.value_counts(unpivoted, "column_name", "raw_value")


def employment_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch and employment length, to assess median imputation."""
    demographics = nan_to_null(read_source(spark, data_dir, DEMOGRAPHICS))
    return profiling.value_counts(demographics, BATCH, "employment_length")


def employment_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the master and analyst mappings of each raw employment type, with row counts."""
    master_lookup = codes.EMPLOYMENT
    analyst_lookup = codes.ANALYST_EMPLOYMENT
    value_counts = (
        read_source(spark, data_dir, DEMOGRAPHICS).groupBy(master_lookup.column).count()
    )
    return value_counts.select(
        master_lookup.column,
        master_lookup.standardized().alias("master_class"),
        analyst_lookup.standardized().alias("analyst_class"),
        (
            analyst_lookup.known_class().isNotNull()
            & master_lookup.known_class().isNull()
        ).alias("lost_in_master"),
        col("count").alias("row_count"),
    )


def unmapped_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values missing from the master lookups, so that mappings can be added."""
    reports = (
        profiling.unknown_spellings(
            read_source(spark, data_dir, source), lookup, source.key
        )
        for source, lookup in MASTER_LOOKUPS
    )
    return reduce(DataFrame.union, reports)


def money_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and unparseable values per money column and parsing rule."""
    columns = [name for _, names in MONEY_COLUMNS for name in names]
    return profiling.money_audit(
        _stack_source_columns(spark, data_dir, MONEY_COLUMNS), columns
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, missing, orphaned, duplicate and null join keys per batch and source."""
    has_key = f"{CUSTOMER} IS NOT NULL"
    has_application = f"{APPLICATIONS.name} > 0"
    coverage_structs = ", ".join(
        f"""struct(
            '{name}' AS source_name,
            count_if({has_key} AND {has_application}) AS applicants,
            count_if({has_key} AND {has_application} AND {name} > 0) AS matched_customers,
            count_if({has_key} AND {has_application} AND {name} = 0) AS absent_customers,
            count_if({has_key} AND NOT {has_application} AND {name} > 0) AS orphan_customers,
            count_if({has_key} AND {name} > 1) AS repeated_customers,
            sum(IF({has_key}, 0, {name})) AS null_key_rows)"""
        for name in (source.name for source in SOURCES if source is not APPLICATIONS)
    )
    return (
        rows_per_customer(read_sources(spark, data_dir))
        .groupBy(BATCH)
        .agg(
            expr(f"bool_or({has_application}) AS applied"),
            expr(f"array({coverage_structs}) AS coverage"),
        )
        .filter("applied")
        .selectExpr(BATCH, "inline(coverage)")
    )


def join_fanout_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose duplicate keys cause join fan-out, with row counts per source."""
    return (
        rows_per_customer(read_sources(spark, data_dir))
        .selectExpr(
            BATCH,
            CUSTOMER,
            f"{APPLICATIONS.name} AS application_rows",
            f"{DEMOGRAPHICS.name} AS demographic_rows",
            f"{FINANCIALS.name} AS financial_rows",
            f"{GEOGRAPHY.name} AS geographic_rows",
            f"{LOANS.name} AS loan_rows",
            f"{CREDIT_HISTORY.name} AS history_rows",
            f"{APPLICATIONS.name} * fanout AS joined_rows",
        )
        .filter("joined_rows > 1")
    )


def _source_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in LANDING_COLUMNS]


def _stack_source_columns(
    spark: SparkSession, data_dir: str, columns: SourceColumns
) -> DataFrame:
    stacked = (
        stack_columns(read_source(spark, data_dir, source), names)
        for source, names in columns
    )
    return reduce(DataFrame.union, stacked)
