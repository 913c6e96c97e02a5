"""DuckDB reference queries for the cleaned sources and the customer master.

The cleaning rules are reimplemented rather than imported, so comparing results also tests them.
"""

from riskmill.schema import (
    CREDIT_HISTORY,
    EXPORTED_FEATURES,
    FINANCIALS,
    GEOGRAPHY,
    Source,
)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def strip_money_sql(expr: str, strip_chars: str) -> str:
    """Return SQL that removes ``strip_chars`` from a currency string and trims the result."""
    return trim_sql(f"regexp_replace({expr}, '[{strip_chars}]', '', 'g')")


def amount(expr: str, strip_chars: str) -> str:
    """Return SQL that parses a currency string as a finite double, or null if it is invalid."""
    stripped = strip_money_sql(expr, strip_chars)
    return (
        rf"CASE WHEN regexp_full_match({stripped}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        f" AND isfinite(try_cast({stripped} AS DOUBLE)) THEN try_cast({stripped} AS DOUBLE) END"
    )


def is_parseable_sql(expr: str, strip_chars: str) -> str:
    """Return a SQL predicate that is true if a currency string is a valid amount or is missing."""
    is_missing = (
        f"{expr} IS NULL OR lower({strip_money_sql(expr, strip_chars)}) = 'nan'"
    )
    return f"({is_missing} OR {amount(expr, strip_chars)} IS NOT NULL)"


def nan_to_null_sql(name: str) -> str:
    """Return SQL that replaces NaN with null in column ``name``."""
    # DuckDB would optimize away a numeric check using Parquet statistics, which exclude NaN.
    return f"IF({name}::VARCHAR LIKE '%nan', NULL, {name})"


def doubles_nan_to_null_sql(source: Source) -> str:
    """Return a select list of the source's double columns with NaN replaced by null."""
    names = (name for name, dtype in source.columns.items() if dtype == "double")
    return ", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in names)


def _fill_median_sql(name: str) -> str:
    value = nan_to_null_sql(name)
    return f"coalesce({value}, median({value}) OVER (PARTITION BY batch)) AS {name}"


ACCOUNT_STATUS_CLASS = """
CASE account_status_code WHEN 'ACT-1' THEN 'Active1' WHEN 'ACT-2' THEN 'Active2'
    WHEN 'ACT-3' THEN 'Active3' WHEN 'ACTIVE' THEN 'Active'
    WHEN 'A01' THEN 'A01' WHEN 'a01' THEN 'A01' END"""

EMPLOYMENT_CLASS = """
CASE WHEN employment_type IN ('Full-time', 'FULL_TIME', 'FT', 'Fulltime', 'Full Time')
        THEN 'Full-time'
    WHEN employment_type IN ('Part Time', 'PART_TIME') THEN 'Part-time'
    WHEN employment_type IN ('Self Employed', 'Self Emp', 'SELF_EMPLOYED', 'Self-employed')
        THEN 'Self-employed'
    WHEN employment_type IN ('Contractor', 'Contract', 'CONTRACT') THEN 'Contract' END"""

LOAN_CLASS = f"""
CASE lower({trim_sql("loan_type")}) WHEN 'personal' THEN 'Personal'
    WHEN 'personal loan' THEN 'Personal' WHEN 'mortgage' THEN 'Mortgage'
    WHEN 'home loan' THEN 'Mortgage' WHEN 'credit card' THEN 'Credit Card'
    WHEN 'cc' THEN 'Credit Card' END"""

CLEAN_APPLICATIONS = f"""
SELECT * EXCLUDE (random_noise_1) REPLACE ({ACCOUNT_STATUS_CLASS} AS account_status_code)
FROM application_metadata"""

CLEAN_DEMOGRAPHICS = f"""
SELECT * REPLACE (
    {amount("annual_income", '$,"')} AS annual_income,
    {_fill_median_sql("employment_length")},
    coalesce({EMPLOYMENT_CLASS}, 'Unknown') AS employment_type)
FROM demographics"""

CLEAN_FINANCIALS = f"""
SELECT cust_num AS customer_ref,
    {", ".join(f"{amount(name, '$,')} AS {name}" for name in FINANCIALS.money)},
    {doubles_nan_to_null_sql(FINANCIALS)}, batch, received_at
FROM financial_ratios
WHERE {" AND ".join(is_parseable_sql(name, "$,") for name in FINANCIALS.money)}"""

CLEAN_LOANS = f"""
SELECT * REPLACE (
    coalesce({LOAN_CLASS}, 'Unknown') AS loan_type,
    {amount("loan_amount", "$,")} AS loan_amount,
    {nan_to_null_sql("interest_rate")} AS interest_rate,
    {nan_to_null_sql("loan_to_value_ratio")} AS loan_to_value_ratio)
FROM loan_details
WHERE {is_parseable_sql("loan_amount", "$,")}"""

CLEAN_CREDIT_HISTORY = f"""
SELECT customer_number AS customer_ref,
    {", ".join(map(_fill_median_sql, list(CREDIT_HISTORY.columns)[1:]))}, batch, received_at
FROM credit_history"""

CUSTOMER_MASTER = f"""
SELECT a.batch, a.* EXCLUDE (batch, received_at),
    d.* EXCLUDE (cust_id, batch, received_at),
    f.* EXCLUDE (customer_ref, batch, received_at)
        REPLACE (coalesce(f.revolving_balance, 0) AS revolving_balance),
    g.state, {doubles_nan_to_null_sql(GEOGRAPHY)},
    l.* EXCLUDE (customer_id, batch, received_at),
    h.* EXCLUDE (customer_ref, batch, received_at)
FROM ({CLEAN_APPLICATIONS}) a
JOIN ({CLEAN_DEMOGRAPHICS}) d ON d.cust_id = a.customer_ref AND d.batch = a.batch
LEFT JOIN ({CLEAN_FINANCIALS}) f ON f.customer_ref = a.customer_ref AND f.batch = a.batch
LEFT JOIN geographic_data g ON g.id = a.customer_ref AND g.batch = a.batch
LEFT JOIN ({CLEAN_LOANS}) l ON l.customer_id = a.customer_ref AND l.batch = a.batch
LEFT JOIN ({CLEAN_CREDIT_HISTORY}) h ON h.customer_ref = a.customer_ref AND h.batch = a.batch"""

# WITH clause defining the CTEs ``master``, ``labeled`` (its training rows) and ``applicants``.
WITH_MASTER = f"""
WITH master AS MATERIALIZED ({CUSTOMER_MASTER}),
labeled AS (SELECT * FROM master WHERE batch = 'train' AND defaulted IN (0, 1)),
applicants AS (SELECT * FROM master WHERE batch = 'score')"""

FEATURE_EXPORT = (
    f"{WITH_MASTER} SELECT batch, {', '.join(EXPORTED_FEATURES)} FROM master"
)
