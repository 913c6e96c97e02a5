"""Data-quality reports in DuckDB SQL."""

from collections.abc import Iterable

from riskmill.plans.cleaning_sql import (
    ACCOUNT_STATUS_CLASS,
    EMPLOYMENT_CLASS,
    LOAN_CLASS,
    WITH_MASTER,
    amount,
    is_parseable_sql,
    nan_to_null_sql,
)
from riskmill.schema import FINANCIALS, SOURCES


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


_NON_NULL_COUNTS = _union_all(
    f"SELECT '{source.name}' AS table_name, batch, '{name}' AS column_name,"
    f" '{data_type.removesuffix('_ntz')}' AS data_type, count(*) AS row_count,"
    f" count({nan_to_null_sql(name) if data_type == 'double' else name}) AS present_count"
    f" FROM {source.name} GROUP BY batch"
    for source in SOURCES
    for name, data_type in source.columns.items()
)

SOURCE_PROFILE = f"""
SELECT *, row_count - present_count AS missing_count,
    sum(row_count - present_count) OVER (PARTITION BY table_name, batch)::BIGINT AS table_missing
FROM ({_NON_NULL_COUNTS})"""

MASTER_NULL_COUNTS = f"""{WITH_MASTER},
counts AS (
    SELECT batch, count(*) AS row_count, count(COLUMNS(* EXCLUDE (batch)))
    FROM master GROUP BY batch)
SELECT batch, column_name, row_count, row_count - filled AS null_count,
    sum(row_count - filled) OVER (PARTITION BY batch)::BIGINT AS total_nulls
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (batch, row_count)) INTO NAME column_name VALUE filled)"""

_CATEGORY_COUNTS = _union_all(
    f"SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count"
    f" FROM {table} GROUP BY {name}"
    for table, names in {
        "application_metadata": ["account_status_code"],
        "demographics": ["employment_type", "education", "marital_status"],
        "loan_details": ["loan_type", "marketing_campaign", "origination_channel"],
    }.items()
    for name in names
)

CATEGORY_VALUE_COUNTS = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (
        PARTITION BY column_name ORDER BY row_count DESC, raw_value NULLS LAST)::INT AS place
FROM ({_CATEGORY_COUNTS})"""

EMPLOYMENT_LENGTH_COUNTS = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY batch) AS share,
    row_number() OVER (
        PARTITION BY batch ORDER BY row_count DESC, employment_length NULLS LAST)::INT AS place
FROM (
    SELECT batch, {nan_to_null_sql("employment_length")} AS employment_length, count(*) AS row_count
    FROM demographics GROUP BY 1, 2)"""

EMPLOYMENT_RULE_COMPARISON = f"""
SELECT employment_type, coalesce(class, 'Unknown') AS master_class,
    CASE WHEN employment_type IN ('Part-time', 'PT') THEN 'Part-time'
        WHEN class = 'Self-employed' THEN 'Self Employed'
        ELSE coalesce(class, employment_type) END AS analyst_class,
    coalesce(employment_type IN ('Part-time', 'PT'), false) AS lost_in_master, row_count
FROM (
    SELECT employment_type, {EMPLOYMENT_CLASS} AS class, count(*) AS row_count
    FROM demographics GROUP BY employment_type)"""

UNMAPPED_CODE_REPORT = _union_all(
    f"SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count,"
    f" count(DISTINCT {key}) AS customers, min(received_at) AS first_received_at"
    f" FROM {table} WHERE {name} IS NOT NULL AND {lookup_expr} IS NULL GROUP BY {name}"
    for table, key, name, lookup_expr in [
        (
            "application_metadata",
            "customer_ref",
            "account_status_code",
            ACCOUNT_STATUS_CLASS,
        ),
        ("demographics", "cust_id", "employment_type", EMPLOYMENT_CLASS),
        ("loan_details", "customer_id", "loan_type", LOAN_CLASS),
    ]
)

MONEY_PARSE_AUDIT = _union_all(
    f"SELECT '{name}' AS column_name, '{rule}' AS rule_name, count(amount) AS number_count,"
    " count(*) FILTER (readable AND amount IS NULL) AS missing_count,"
    " count(*) FILTER (NOT readable) AS unreadable_count,"
    " coalesce(sum(amount), 0) AS total_amount"
    f" FROM (SELECT {amount(expr, strip_chars)} AS amount, {is_parseable_sql(expr, strip_chars)} AS readable"
    f" FROM {table})"
    for table, names in {
        "demographics": ["annual_income"],
        "financial_ratios": FINANCIALS.money,
        "loan_details": ["loan_amount"],
    }.items()
    for name in names
    for rule, expr, strip_chars in [
        ("lenient", name, '$,"'),
        ("strict", name, "$,"),
        ("zero_fill", f"coalesce({name}, '0')", "$"),
    ]
)

JOIN_COVERAGE = _union_all(f"""
SELECT batch, '{source.name}' AS source_name,
    count(a.customer) AS applicants,
    count(a.customer) FILTER (s.customer IS NOT NULL) AS matched_customers,
    count(a.customer) FILTER (s.customer IS NULL) AS absent_customers,
    count(s.customer) FILTER (a.customer IS NULL) AS orphan_customers,
    count(s.customer) FILTER (s.n > 1) AS repeated_customers,
    coalesce(sum(s.n) FILTER (s.customer IS NULL), 0)::BIGINT AS null_key_rows
FROM (SELECT DISTINCT batch, customer_ref AS customer FROM application_metadata) a
FULL JOIN (SELECT batch, {source.key} AS customer, count(*) AS n FROM {source.name} GROUP BY ALL) s
    USING (batch, customer)
GROUP BY 1 HAVING count(a.batch) > 0""" for source in SOURCES[1:])

_ROWS_PER_CUSTOMER = ", ".join(
    f"{alias} AS (SELECT batch, {source.key} AS customer_ref, count(*) AS n"
    f" FROM {source.name} GROUP BY ALL)"
    for alias, source in zip("adfglh", SOURCES)
)

JOIN_FANOUT_CUSTOMERS = f"""
WITH {_ROWS_PER_CUSTOMER}
SELECT batch, customer_ref, a.n AS application_rows, d.n AS demographic_rows,
    coalesce(f.n, 0) AS financial_rows, coalesce(g.n, 0) AS geographic_rows,
    coalesce(l.n, 0) AS loan_rows, coalesce(h.n, 0) AS history_rows,
    a.n * d.n * coalesce(f.n, 1) * coalesce(g.n, 1) * coalesce(l.n, 1) * coalesce(h.n, 1)
        AS joined_rows
FROM a JOIN d USING (batch, customer_ref)
LEFT JOIN f USING (batch, customer_ref) LEFT JOIN g USING (batch, customer_ref)
LEFT JOIN l USING (batch, customer_ref) LEFT JOIN h USING (batch, customer_ref)
WHERE joined_rows > 1"""
