"""Schemas of the lender's source tables and the feature columns used by the models."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

CUSTOMER = "customer_ref"
LABEL = "defaulted"
BATCH = "batch"
DELIVERY = "delivery_id"
MODEL = "model_name"

TRAINING_BATCH = "train"
SCORING_BATCH = "score"

# Metadata columns added to every source row at ingestion.
LANDING_COLUMNS = {BATCH: "string", "received_at": "timestamp_ntz"}

# DataFrames keyed by source name.
SourceTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Source:
    """The schema and file format of a customer data feed.

    ``columns`` maps each column to its landing table type, with the customer key first. ``money``
    lists the string columns that must contain a monetary amount. ``headers`` maps column names to
    file headers where the two differ.
    """

    name: str
    file_format: str
    columns: Mapping[str, str]
    money: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def file_headers(self) -> list[str]:
        return [self.headers.get(name, name) for name in self.columns]

    @property
    def landed_schema(self) -> str:
        return to_ddl({**self.columns, **LANDING_COLUMNS})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a string, double or null as a SQL literal."""
    if isinstance(value, str):
        return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"
    return "NULL" if value is None else f"double('{value}')"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def require_columns(table: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``table``."""
    present = set(table.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{purpose} needs the absent column(s): {', '.join(missing)}")


APPLICATIONS = Source(
    name="application_metadata",
    file_format="csv",
    columns={
        "customer_ref": "bigint",
        "application_id": "bigint",
        "applied_at": "timestamp_ntz",
        "customer_since_year": "int",
        "contact_method": "string",
        "referrer_code": "string",
        "account_status_code": "string",
        "random_noise_1": "double",
        "num_login_sessions": "int",
        "num_support_calls": "int",
        "num_branch_visits": "int",
        "autopay_flag": "int",
        "officer_note": "string",
        LABEL: "int",
    },
    headers={LABEL: "default"},
)

DEMOGRAPHICS = Source(
    name="demographics",
    file_format="csv",
    columns={
        "cust_id": "bigint",
        "age": "int",
        "annual_income": "string",
        "employment_length": "double",
        "employment_type": "string",
        "education": "string",
        "marital_status": "string",
        "num_dependents": "int",
    },
)

# Monetary columns of the financial feed, which arrive as formatted strings.
_FINANCIAL_AMOUNTS = (
    "monthly_income",
    "existing_monthly_debt",
    "monthly_payment",
    "revolving_balance",
    "credit_usage_amount",
    "available_credit",
    "total_monthly_debt_payment",
    "total_debt_amount",
    "monthly_free_cash_flow",
)

FINANCIALS = Source(
    name="financial_ratios",
    file_format="jsonl",
    columns={
        "cust_num": "bigint",
        **dict.fromkeys(_FINANCIAL_AMOUNTS, "string"),
        "debt_to_income_ratio": "double",
        "payment_to_income_ratio": "double",
        "credit_utilization": "double",
        "savings_to_income_ratio": "double",
        "housing_cost_ratio": "double",
        "cash_buffer_months": "double",
    },
    money=_FINANCIAL_AMOUNTS,
)

GEOGRAPHY = Source(
    name="geographic_data",
    file_format="xml",
    columns={
        "id": "bigint",
        "state": "string",
        "regional_unemployment_rate": "double",
        "regional_median_income": "double",
        "regional_median_rent": "double",
        "housing_price_index": "double",
        "cost_of_living_index": "double",
    },
)

LOANS = Source(
    name="loan_details",
    file_format="xlsx",
    columns={
        "customer_id": "bigint",
        "loan_type": "string",
        "loan_amount": "string",
        "loan_term": "int",
        "interest_rate": "double",
        "loan_to_value_ratio": "double",
        "marketing_campaign": "string",
        "origination_channel": "string",
        "loan_use": "string",
        "branch_code": "string",
    },
    money=("loan_amount",),
)

CREDIT_HISTORY = Source(
    name="credit_history",
    file_format="parquet",
    columns={
        "customer_number": "bigint",
        "credit_score": "double",
        "num_credit_accounts": "double",
        "num_delinquencies_2yrs": "double",
        "num_inquiries_6mo": "double",
        "recent_inquiry_count": "double",
        "total_credit_limit": "double",
        "account_diversity_index": "double",
        "avg_account_age": "double",
        "oldest_account_years": "double",
        "num_closed_accounts": "double",
        "months_since_delinquency": "double",
    },
)

# Listed in join order.
SOURCES = (APPLICATIONS, DEMOGRAPHICS, FINANCIALS, GEOGRAPHY, LOANS, CREDIT_HISTORY)

SCORE_LOG = "score_log"
SCORE_LOG_SCHEMA = (
    "score_id bigint, customer_id bigint, model_name string, prob double, "
    "scored_at timestamp_ntz, received_at timestamp_ntz"
)

DELIVERY_FILES = "delivery_files"
DELIVERY_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, source_name string, file_name string, "
    "file_bytes binary, received_at timestamp_ntz"
)

# Model inputs in feature vector order: numeric features, then categorical features.
NUMERIC_FEATURES = (
    "age",
    "annual_income",
    "employment_length",
    "num_dependents",
    "monthly_income",
    "existing_monthly_debt",
    "monthly_payment",
    "debt_to_income_ratio",
    "payment_to_income_ratio",
    "total_debt_amount",
    "monthly_free_cash_flow",
    "credit_score",
    "num_credit_accounts",
    "credit_utilization",
    "available_credit",
    "num_delinquencies_2yrs",
    "num_inquiries_6mo",
    "recent_inquiry_count",
    "loan_amount",
    "loan_term",
    "interest_rate",
    "loan_to_value_ratio",
)
CATEGORY_FEATURES = ("employment_type", "education", "marital_status")
FEATURES = NUMERIC_FEATURES + CATEGORY_FEATURES

# Column order of the feature CSV. Downstream consumers depend on it.
EXPORTED_FEATURES = (
    "age",
    "annual_income",
    "employment_length",
    "employment_type",
    "education",
    "marital_status",
    "num_dependents",
    "monthly_income",
    "existing_monthly_debt",
    "monthly_payment",
    "debt_to_income_ratio",
    "payment_to_income_ratio",
    "credit_score",
    "num_credit_accounts",
    "num_delinquencies_2yrs",
    "num_inquiries_6mo",
    "recent_inquiry_count",
    "credit_utilization",
    "available_credit",
    "loan_amount",
    "loan_term",
    "interest_rate",
    "loan_to_value_ratio",
    "total_debt_amount",
    "monthly_free_cash_flow",
)
