"""DuckDB reference queries for the score audits."""

from riskmill.plans.cleaning_sql import amount, nan_to_null_sql
from riskmill.plans.scorecards_sql import SCORE_TABLES


def _as_of_value_sql(source: str) -> str:
    return (
        "first(figure ORDER BY a.received_at DESC, figure DESC NULLS LAST)"
        f" FILTER (source = '{source}' AND a.received_at <= scored_at)"
    )


POINT_IN_TIME_INPUTS = f"""WITH {SCORE_TABLES},
arrivals(customer_id, received_at, source, figure) AS (
    SELECT customer_ref, received_at, 'application', NULL::DOUBLE FROM application_metadata
    UNION ALL SELECT id, received_at, 'region', NULL FROM geographic_data
    UNION ALL SELECT cust_id, received_at, 'person', {amount("annual_income", '$,"')}
        FROM demographics
    UNION ALL SELECT cust_num, received_at, 'finances', {nan_to_null_sql("debt_to_income_ratio")}
        FROM financial_ratios
    UNION ALL SELECT customer_id, received_at, 'loan', {amount("loan_amount", "$,")}
        FROM loan_details
    UNION ALL SELECT customer_number, received_at, 'bureau', {nan_to_null_sql("credit_score")}
        FROM credit_history)
SELECT score_id, customer_id, model_name,
    (count(DISTINCT source) FILTER (a.received_at <= scored_at))::INT AS sources_known,
    count(*) FILTER (a.received_at > scored_at) AS later_rows,
    {_as_of_value_sql("person")} AS annual_income, {_as_of_value_sql("finances")} AS debt_to_income_ratio,
    {_as_of_value_sql("loan")} AS loan_amount, {_as_of_value_sql("bureau")} AS credit_score
FROM events LEFT JOIN arrivals a USING (customer_id) GROUP BY 1, 2, 3"""

APPROVALS_BY_SEGMENT = f"""WITH {SCORE_TABLES},
people AS (
    SELECT cust_id AS customer_id, (floor(age / 10) * 10)::BIGINT::VARCHAR AS age, marital_status
    FROM demographics d
    QUALIFY row_number() OVER (PARTITION BY cust_id
        ORDER BY received_at DESC, d.age DESC NULLS LAST, marital_status DESC NULLS LAST) = 1),
decided AS (
    SELECT *, (recommendation = 'AUTO-APPROVE')::INT AS approved
    FROM latest LEFT JOIN people USING (customer_id) LEFT JOIN outcomes USING (customer_id)),
cells AS (
    SELECT *, 'age' AS dimension, age AS segment FROM decided
    UNION ALL SELECT *, 'marital_status', marital_status FROM decided)
SELECT model_name, dimension, segment, count(*) AS customers, avg(approved) AS approval_rate,
    avg(approved) / nullif((
        SELECT avg(o.approved) FROM cells o
        WHERE o.model_name = c.model_name AND o.dimension = c.dimension
            AND o.segment IS DISTINCT FROM c.segment), 0) AS approval_ratio,
    avg(1 - approved) FILTER (defaulted = 0) AS good_unapproved_rate,
    avg(approved) FILTER (defaulted = 1) AS bad_approved_rate
FROM cells c GROUP BY model_name, dimension, segment"""
