"""DuckDB reference queries for the expected contents of the database tables after a load."""

from riskmill.plans.cleaning_sql import (
    LOAN_CLASS,
    amount,
    doubles_nan_to_null_sql,
    is_parseable_sql,
)
from riskmill.schema import APPLICATIONS, LOANS

LOAN_TABLE = f"""
SELECT * REPLACE (
    {LOAN_CLASS} AS loan_type,
    {amount("coalesce(loan_amount, '0')", "$")} AS loan_amount,
    {doubles_nan_to_null_sql(LOANS)})
FROM loan_details
WHERE {is_parseable_sql("loan_amount", "$")}"""

APPLICATION_TABLE = f"""
SELECT * REPLACE ({doubles_nan_to_null_sql(APPLICATIONS)}) FROM application_metadata"""
