"""Scorecard decisions and metrics in DuckDB SQL."""

from riskmill.plans.cleaning_sql import nan_to_null_sql

BAND_ORDER = """
CASE WHEN prob < 0.3::DOUBLE THEN 1 WHEN prob < 0.5::DOUBLE THEN 2
    WHEN prob < 0.7::DOUBLE THEN 3 ELSE 4 END"""

# Shared CTEs: ``events`` and ``latest`` hold scores with decisions; ``known`` adds labels.
SCORE_TABLES = f"""
bands(band_order, risk_category, recommendation) AS (VALUES
    (1, 'Low Risk', 'AUTO-APPROVE'), (2, 'Medium Risk', 'MANUAL REVIEW'),
    (3, 'High Risk', 'HIGH RISK - CAREFUL'), (4, 'Very High Risk', 'AUTO-REJECT')),
events AS (
    SELECT *, (prob > 0.5)::INT AS predicted_default
    FROM (SELECT DISTINCT * REPLACE ({nan_to_null_sql("prob")} AS prob) FROM score_log)
    JOIN bands ON band_order = {BAND_ORDER}),
latest AS (
    SELECT * FROM events WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC) = 1),
outcomes AS (
    SELECT customer_ref AS customer_id, max(defaulted) AS defaulted
    FROM application_metadata WHERE defaulted IN (0, 1) GROUP BY 1),
known AS (SELECT * FROM latest JOIN outcomes USING (customer_id) WHERE prob BETWEEN 0 AND 1)"""

LENDING_DECISIONS = f"""WITH {SCORE_TABLES}
SELECT model_name, customer_id, prob, predicted_default, risk_category, recommendation
FROM latest"""

PREDICTION_SUMMARY = f"""WITH {SCORE_TABLES}
SELECT model_name, count(*) AS customers, count(*) - count(prob) AS missing_scores,
    count(*) FILTER (prob > 0.5) AS predicted_defaults,
    count(*) FILTER (prob <= 0.5) AS predicted_non_defaults,
    100 * predicted_defaults / nullif(count(prob), 0) AS default_pct,
    100 * predicted_non_defaults / nullif(count(prob), 0) AS non_default_pct,
    avg(prob) AS mean_prob
FROM latest GROUP BY model_name"""

RISK_DISTRIBUTION = f"""WITH {SCORE_TABLES}
SELECT model_name, bands.*,
    count(*) FILTER (latest.band_order = bands.band_order) AS customers,
    100 * customers / count(*) AS pct
FROM latest, bands GROUP BY 1, 2, 3, 4"""

PROBABILITY_HISTOGRAM = f"""WITH {SCORE_TABLES},
valid AS (SELECT model_name, prob FROM latest WHERE prob BETWEEN 0 AND 1),
ranges AS (
    SELECT model_name, min(prob) - IF(min(prob) = max(prob), 0.5, 0) AS lo,
        max(prob) + IF(min(prob) = max(prob), 0.5, 0) AS hi
    FROM valid GROUP BY model_name)
SELECT model_name, bin::INT AS bin_index, lo + (hi - lo) * bin / 50 AS bin_low,
    lo + (hi - lo) * (bin + 1) / 50 AS bin_high,
    count(*) FILTER (least(floor((prob - lo) / (hi - lo) * 50), 49) = bin) AS customers
FROM valid JOIN ranges USING (model_name), range(50) AS bins(bin) GROUP BY 1, 2, 3, 4"""

DECISION_PREVIEW = f"""WITH {SCORE_TABLES}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY customer_id)::INT AS place,
    customer_id, prob, predicted_default, risk_category, recommendation
FROM latest QUALIFY place <= 10"""

PROBABILITY_PROFILE = f"""WITH {SCORE_TABLES}
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY prob, customer_id) - 1)::INT
        AS sample_index,
    customer_id, prob
FROM (
    SELECT * FROM latest WHERE prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY customer_id) <= 100)"""

MODEL_COMPARISON = f"""WITH {SCORE_TABLES},
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM known WINDOW ascending AS (PARTITION BY model_name ORDER BY prob)),
report AS (
    SELECT model_name, count(*) AS customers, avg((defaulted = predicted_default)::INT) AS accuracy,
        coalesce(avg(defaulted) FILTER (predicted_default = 1), 0) AS default_precision,
        coalesce(avg(predicted_default) FILTER (defaulted = 1), 0) AS default_recall,
        coalesce(2 * sum(defaulted * predicted_default)
            / nullif(sum(defaulted + predicted_default), 0), 0) AS f1,
        (sum(mid_rank * defaulted) - sum(defaulted) * (sum(defaulted) + 1) / 2)
            / nullif(sum(defaulted) * sum(1 - defaulted), 0) AS roc_auc
    FROM ranked GROUP BY model_name)
SELECT *, roc_auc IS NOT NULL
    AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM report"""

ROC_CURVES = f"""WITH {SCORE_TABLES}
SELECT DISTINCT model_name, dense_rank() OVER descending AS point, prob AS threshold,
    sum(1 - defaulted) OVER descending / nullif(sum(1 - defaulted) OVER model, 0) AS fpr,
    sum(defaulted) OVER descending / nullif(sum(defaulted) OVER model, 0) AS tpr
FROM known
WINDOW model AS (PARTITION BY model_name),
    descending AS (PARTITION BY model_name ORDER BY prob DESC)
UNION ALL
SELECT model_name, 0, NULL, 0 / nullif(sum(1 - defaulted), 0), 0 / nullif(sum(defaulted), 0)
FROM known GROUP BY model_name"""

CONFUSION_MATRIX = f"""WITH {SCORE_TABLES}
SELECT model_name, actual, predicted,
    count(*) FILTER (defaulted = actual AND predicted_default = predicted) AS customers
FROM known, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted) GROUP BY 1, 2, 3"""

RISK_BAND_BACKTEST = f"""WITH {SCORE_TABLES}
SELECT model_name, risk_category, count(prob) AS customers,
    count(*) FILTER (defaulted = 1) AS defaults, avg(defaulted) AS default_rate,
    avg(prob) AS mean_prob
FROM (SELECT DISTINCT model_name, bands.risk_category FROM known, bands)
LEFT JOIN known USING (model_name, risk_category) GROUP BY 1, 2"""

APPROVAL_CUTOFF_SWEEP = f"""WITH {SCORE_TABLES}
SELECT model_name, pct::INT AS cutoff_pct, count(*) FILTER (prob < pct / 100) AS approved,
    count(*) FILTER (prob < pct / 100 AND defaulted = 1) AS approved_defaults,
    approved / count(*) AS approval_rate,
    approved_defaults / nullif(approved, 0) AS approved_default_rate,
    (sum(defaulted) - approved_defaults) / nullif(sum(defaulted), 0) AS defaults_avoided_rate
FROM known, range(1, 100) AS cutoffs(pct) GROUP BY 1, 2"""
