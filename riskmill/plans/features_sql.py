"""DuckDB reference queries for feature preparation and feature reports."""

from riskmill.plans.cleaning_sql import WITH_MASTER
from riskmill.schema import CATEGORY_FEATURES, NUMERIC_FEATURES

_CATEGORIES = " UNION ".join(
    f"SELECT '{name}' AS column_name, coalesce({name}, 'nan') AS category"
    " FROM master WHERE batch = 'train'"
    for name in CATEGORY_FEATURES
)

_WITH_VOCABULARY = f"""{WITH_MASTER},
vocabulary AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
    FROM ({_CATEGORIES}))"""

_PREPARED_FEATURES = ", ".join(
    [
        *(
            f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}"
            for name in NUMERIC_FEATURES
        ),
        *(
            f"coalesce((SELECT code FROM vocabulary WHERE column_name = '{name}'"
            f" AND category = coalesce({name}, 'nan')), -1) AS {name}_encoded"
            for name in CATEGORY_FEATURES
        ),
    ]
)

CATEGORY_VOCABULARY = f"{_WITH_VOCABULARY} SELECT * FROM vocabulary"

TRAINING_MATRIX = f"""{_WITH_VOCABULARY}
SELECT customer_ref, defaulted, {_PREPARED_FEATURES} FROM labeled"""

SCORING_MATRIX = (
    f"{_WITH_VOCABULARY} SELECT customer_ref, {_PREPARED_FEATURES} FROM applicants"
)

FEATURE_MEDIANS = WITH_MASTER + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature,
    (SELECT median({name}::DOUBLE) FROM labeled) AS train_median,
    (SELECT median({name}::DOUBLE) FROM applicants) AS score_median,
    (SELECT count(*) - count({name}) FROM labeled) AS train_missing,
    (SELECT count(*) - count({name}) FROM applicants) AS score_missing"""
    for name in NUMERIC_FEATURES
)

# Adds the ``sides`` CTE, which holds ``train_rows`` and ``test_rows`` per class.
WITH_SPLITS = f"""{WITH_MASTER},
classes AS (
    SELECT defaulted, count(*) AS c, sum(count(*)) OVER () AS n, (n + 4) // 5 AS t
    FROM labeled GROUP BY defaulted),
sides AS (
    SELECT defaulted, (c - places)::BIGINT AS train_rows, places::BIGINT AS test_rows
    FROM (
        SELECT *, t * c // n + (
            row_number() OVER (ORDER BY t * c % n DESC, defaulted)
            <= t - sum(t * c // n) OVER ())::INT AS places
        FROM classes))"""

BALANCED_CLASS_WEIGHTS = f"""{WITH_SPLITS}
SELECT defaulted, train_rows, sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS weight
FROM sides WHERE train_rows > 0"""

RATIO_FEATURES = f"""{WITH_MASTER}
SELECT batch, customer_ref,
    annual_income / nullif(regional_median_income, 0) AS income_vs_regional,
    monthly_income / nullif(regional_median_rent, 0) AS rent_affordability,
    total_debt_amount / nullif(annual_income, 0) AS debt_burden
FROM master"""

_NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, batch, {name}::DOUBLE AS value FROM master"
    for name in NUMERIC_FEATURES
)

FEATURE_DRIFT = f"""{WITH_MASTER},
cells AS ({_NUMERIC_CELLS}),
baseline AS (
    SELECT feature, list(value ORDER BY value) AS sorted, count(*) AS n
    FROM cells WHERE batch = 'train' AND value IS NOT NULL GROUP BY feature),
cuts AS (SELECT feature, [sorted[(k * n + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
bins AS (
    SELECT feature, IF(value IS NULL, 10, len([cut FOR cut IN cuts IF cut < value])) AS bin,
        count(*) FILTER (batch = 'train') AS past, count(*) FILTER (batch = 'score') AS recent
    FROM cells JOIN cuts USING (feature) GROUP BY 1, 2),
shares AS (
    SELECT feature,
        greatest(past / sum(past) OVER (PARTITION BY feature), 0.0001) AS a,
        greatest(recent / sum(recent) OVER (PARTITION BY feature), 0.0001) AS b
    FROM bins QUALIFY sum(recent) OVER (PARTITION BY feature) > 0),
indexes AS (SELECT feature, sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY feature),
means AS (
    SELECT feature, avg(value) FILTER (batch = 'train') AS train_mean,
        avg(value) FILTER (batch = 'score') AS score_mean
    FROM cells GROUP BY feature)
SELECT * FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature)
LEFT JOIN indexes USING (feature) LEFT JOIN means USING (feature)"""

# ROC AUC computed from the Mann-Whitney U statistic, using mid-ranks for ties.
SINGLE_FEATURE_AUC = f"WITH matrix AS MATERIALIZED ({TRAINING_MATRIX})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature,
    (sum(mid_rank * defaulted) - sum(defaulted) * (sum(defaulted) + 1) / 2)
        / nullif(sum(defaulted) * sum(1 - defaulted), 0) AS roc_auc,
    greatest(roc_auc, 1 - roc_auc) AS strength, count(DISTINCT {name}) AS distinct_values
FROM (
    SELECT defaulted, {name},
        (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mid_rank
    FROM matrix WHERE {name} IS NOT NULL)"""
    for name in (
        *NUMERIC_FEATURES,
        *(f"{category}_encoded" for category in CATEGORY_FEATURES),
    )
)
