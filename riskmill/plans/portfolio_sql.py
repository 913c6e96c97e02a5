"""Credit portfolio reports in DuckDB SQL."""

from riskmill.plans.cleaning_sql import CLEAN_LOANS, WITH_MASTER
from riskmill.plans.features_sql import WITH_SPLITS
from riskmill.plans.scorecards_sql import SCORE_TABLES

CLASS_BALANCE = f"""{WITH_MASTER}
SELECT count(*) AS master_rows, count(*) FILTER (defaulted IN (0, 1)) AS labeled_rows,
    master_rows - labeled_rows AS unlabeled_rows, count(*) FILTER (defaulted = 1) AS defaults,
    count(*) FILTER (defaulted = 0) AS non_defaults,
    defaults / nullif(labeled_rows, 0) AS default_rate,
    non_defaults / nullif(labeled_rows, 0) AS non_default_rate
FROM master WHERE batch = 'train'"""

DEFAULT_RATE_BY_SEGMENT = f"""{WITH_MASTER}
SELECT dimension, segment, count(*) AS row_count, sum(defaulted)::BIGINT AS defaults,
    avg(defaulted) AS default_rate
FROM (SELECT *, 'all' AS "all" FROM labeled)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    "all", employment_type, education, marital_status, account_status_code, loan_type,
    origination_channel, marketing_campaign, state))
GROUP BY dimension, segment"""

DEFAULT_RATE_COMPARISON = f"""{WITH_SPLITS}, {SCORE_TABLES}
SELECT population, coalesce(n, 0)::BIGINT AS row_count, coalesce(bad, 0)::BIGINT AS defaults,
    bad / nullif(n, 0) AS default_rate
FROM (
    SELECT 'Train Set', sum(train_rows), sum(train_rows * defaulted) FROM sides
    UNION ALL SELECT 'Test Set', sum(test_rows), sum(test_rows * defaulted) FROM sides
    UNION ALL SELECT 'Predictions', count(*), sum(predicted_default) FROM latest
    WHERE model_name = 'champion' AND prob BETWEEN 0 AND 1
        AND customer_id IN (SELECT customer_ref FROM application_metadata WHERE batch = 'score')
) AS populations(population, n, bad)"""

EXPOSURE_BY_RISK_BAND = f"""WITH {SCORE_TABLES}
SELECT batch, loan_type, coalesce(risk_category, 'Unscored') AS risk_category, count(*) AS loans,
    coalesce(sum(loan_amount), 0) AS total_amount,
    coalesce(sum(prob * loan_amount), 0) AS expected_default_amount
FROM ({CLEAN_LOANS}) l
LEFT JOIN latest ON latest.customer_id = l.customer_id AND model_name = 'champion'
GROUP BY 1, 2, 3"""

MANUAL_REVIEW_QUEUE = f"""WITH {SCORE_TABLES}
SELECT model_name, branch_code,
    row_number() OVER (
        PARTITION BY model_name, branch_code ORDER BY prob DESC, customer_id)::INT AS place,
    customer_id, prob, count(*) OVER (PARTITION BY model_name, branch_code) AS queue_length
FROM latest
JOIN (SELECT DISTINCT customer_id, branch_code FROM loan_details WHERE batch = 'score')
    USING (customer_id)
WHERE recommendation = 'MANUAL REVIEW'"""

MODEL_SWAP_MATRIX = f"""WITH {SCORE_TABLES},
pairs AS (
    SELECT customer_id, defaulted, a.recommendation AS champion_recommendation,
        b.recommendation AS challenger_recommendation
    FROM latest a JOIN latest b USING (customer_id) LEFT JOIN outcomes USING (customer_id)
    WHERE a.model_name = 'champion' AND b.model_name = 'challenger')
SELECT champion_recommendation, challenger_recommendation, count(customer_id) AS customers,
    count(defaulted) AS labeled_customers, count(*) FILTER (defaulted = 1) AS defaults
FROM (
    SELECT a.recommendation AS champion_recommendation,
        b.recommendation AS challenger_recommendation
    FROM bands a, bands b)
LEFT JOIN pairs USING (champion_recommendation, challenger_recommendation) GROUP BY 1, 2"""

RISK_BAND_MIGRATION = f"""WITH {SCORE_TABLES}
SELECT model_name, from_band, to_band, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, from_band) AS share
FROM (
    SELECT model_name, customer_id, risk_category AS to_band,
        lag(risk_category) OVER (
            PARTITION BY model_name, customer_id ORDER BY scored_at, score_id) AS from_band
    FROM events WHERE customer_id IS NOT NULL AND prob BETWEEN 0 AND 1)
WHERE from_band IS NOT NULL GROUP BY 1, 2, 3"""

REGIONAL_RISK_TREND = f"""WITH {SCORE_TABLES},
homes AS (
    SELECT id AS customer_id, state FROM geographic_data
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, state DESC NULLS LAST) = 1)
SELECT model_name, state, date_trunc('month', scored_at)::DATE AS score_month, count(*) AS scores,
    count(DISTINCT customer_id) AS customers, avg(prob) AS mean_prob,
    count(*) FILTER (recommendation = 'AUTO-REJECT') AS auto_rejects
FROM events LEFT JOIN homes USING (customer_id) WHERE prob BETWEEN 0 AND 1 GROUP BY 1, 2, 3"""
