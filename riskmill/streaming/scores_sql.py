"""Expected final state of the score stream tables, computed in DuckDB SQL over the full log."""

from riskmill.plans.scorecards_sql import SCORE_TABLES

CURRENT_DECISIONS = f"""WITH {SCORE_TABLES}
SELECT model_name, customer_id, prob, predicted_default, risk_category, recommendation,
    score_id, scored_at
FROM latest"""

DAILY_RISK_COUNTS = f"""WITH {SCORE_TABLES}
SELECT scored_at::DATE AS score_date, model_name, risk_category, count(*) AS scores,
    count(*) FILTER (received_at > scored_at + INTERVAL 24 HOUR) AS late_scores,
    avg(prob) AS mean_prob
FROM events GROUP BY 1, 2, 3"""
