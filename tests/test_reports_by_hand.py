"""Check reports against hand-calculated values for a synthetic five-customer dataset."""

import math
from datetime import date, datetime

import pytest

from riskmill.plans import audits, features, portfolio, quality, scorecards
from tests import lender
from tests.support import assert_same_rows

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 10) for month in (1, 2, 3))

# Customer ID, default label, latest champion and challenger scores, age, state and loan amount.
CUSTOMERS = [
    (1, 0, 0.0, 0.1, 25, "Ash", "$1,000"),
    (2, 1, 0.25, 0.6, 29, "Ash", "2000"),
    (3, 0, 0.25, 0.6, 41, "Elm", "400"),
    (4, 1, 0.5, 0.4, 45, "Elm", "pending"),
    (5, 0, 1.0, None, 47, None, "50"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {name: [] for name in lender.TABLE_SCHEMAS}
    events = [(1, "champion", 0.9, JANUARY)]
    for key, label, champion, challenger, age, state, amount in CUSTOMERS:
        events += [
            (key, "champion", champion, FEBRUARY),
            (key, "challenger", challenger, FEBRUARY),
        ]
        tables["application_metadata"].append({"customer_ref": key, "defaulted": label})
        tables["demographics"].append({"cust_id": key, "age": age})
        tables["geographic_data"] += [{"id": key, "state": state}] * (state is not None)
        tables["loan_details"] += [
            {"customer_id": key, "loan_type": "cc", "loan_amount": amount}
        ]
    tables["loan_details"] += [
        {"customer_id": key, "loan_amount": "7"} for key in (9, 9, None)
    ]
    for key, age in [(6, 25), (7, 60)]:
        tables["application_metadata"].append({"customer_ref": key, "batch": "score"})
        tables["demographics"].append({"cust_id": key, "age": age, "batch": "score"})
    tables["credit_history"] = [
        {
            "customer_number": 1,
            "credit_score": score,
            "received_at": received_at,
            "batch": "pilot",
        }
        for score, received_at in [
            (800, JANUARY),
            (600, FEBRUARY),
            (650, FEBRUARY),
            (300, MARCH),
        ]
    ]
    columns = ("customer_id", "model_name", "prob", "scored_at")
    tables["score_log"] = [
        dict(zip(columns, event), score_id=i) for i, event in enumerate(events)
    ]
    return lender.write_tables(tmp_path_factory.mktemp("by_hand"), tables)


@pytest.fixture
def champion(spark, data_dir):
    """Return a job runner that filters to the champion model and drops ``model_name``."""
    return (
        lambda job: job(spark, data_dir)
        .filter("model_name = 'champion'")
        .drop("model_name")
    )


def test_roc_curves(champion):
    assert_same_rows(
        champion(scorecards.roc_curves).collect(),
        [
            (0, None, 0.0, 0.0),
            (1, 1.0, 1 / 3, 0.0),
            (2, 0.5, 1 / 3, 0.5),
            (3, 0.25, 2 / 3, 1.0),
            (4, 0.0, 1.0, 1.0),
        ],
    )


def test_probability_histogram(champion):
    bins = champion(scorecards.probability_histogram).collect()
    assert len(bins) == 50
    assert_same_rows(
        (row for row in bins if row.customers),
        [
            (0, 0.0, 0.02, 1),
            (12, 0.24, 0.26, 2),
            (25, 0.5, 0.52, 1),
            (49, 0.98, 1.0, 1),
        ],
    )


def test_approval_cutoff_sweep(champion):
    assert_same_rows(
        champion(scorecards.approval_cutoff_sweep)
        .filter("cutoff_pct IN (25, 26, 51)")
        .collect(),
        [
            (25, 1, 0, 0.2, 0.0, 1.0),
            (26, 3, 1, 0.6, 1 / 3, 0.5),
            (51, 4, 2, 0.8, 0.5, 0.0),
        ],
    )


def test_risk_band_backtest(champion):
    assert_same_rows(
        champion(scorecards.risk_band_backtest).collect(),
        [
            ("Low Risk", 3, 1, 1 / 3, 0.5 / 3),
            ("Medium Risk", 0, 0, None, None),
            ("High Risk", 1, 1, 1.0, 0.5),
            ("Very High Risk", 1, 0, 0.0, 1.0),
        ],
    )


def test_regional_risk_trend(champion):
    assert_same_rows(
        champion(portfolio.regional_risk_trend).collect(),
        [
            ("Ash", date(2025, 1, 1), 1, 1, 0.9, 1),
            ("Ash", date(2025, 2, 1), 2, 2, 0.125, 0),
            ("Elm", date(2025, 2, 1), 2, 2, 0.375, 0),
            (None, date(2025, 2, 1), 1, 1, 1.0, 1),
        ],
    )


def test_fair_lending_audit(champion):
    assert_same_rows(
        champion(audits.fair_lending_audit).collect(),
        [
            ("age", "20", 2, 1.0, 3.0, 0.0, 1.0),
            ("age", "40", 3, 1 / 3, 1 / 3, 0.5, 0.0),
            ("marital_status", None, 5, 0.6, None, 1 / 3, 0.5),
        ],
    )


def test_point_in_time_inputs(champion):
    assert_same_rows(
        champion(audits.point_in_time_inputs).filter("customer_id IN (1, 4)").collect(),
        [
            (0, 1, 1, 7, None, None, None, 800.0),
            (1, 1, 5, 1, None, None, 1000.0, 650.0),
            (7, 4, 4, 0, None, None, None, None),
        ],
    )


def test_model_swap_matrix(spark, data_dir):
    cells = portfolio.model_swap_matrix(spark, data_dir).collect()
    assert len(cells) == 16
    assert_same_rows(
        (row for row in cells if row.customers),
        [
            ("AUTO-APPROVE", "AUTO-APPROVE", 1, 1, 0),
            ("AUTO-APPROVE", "HIGH RISK - CAREFUL", 2, 2, 1),
            ("HIGH RISK - CAREFUL", "MANUAL REVIEW", 1, 1, 1),
            ("AUTO-REJECT", "AUTO-REJECT", 1, 1, 0),
        ],
    )


def test_exposure_by_risk_band(spark, data_dir):
    assert_same_rows(
        portfolio.exposure_by_risk_band(spark, data_dir).collect(),
        [
            ("train", "Credit Card", "Low Risk", 3, 3400.0, 600.0),
            ("train", "Credit Card", "Very High Risk", 1, 50.0, 50.0),
            ("train", "Unknown", "Unscored", 3, 21.0, 0.0),
        ],
    )


def test_join_coverage(spark, data_dir):
    assert_same_rows(
        quality.join_coverage(spark, data_dir)
        .filter("batch = 'train'")
        .drop("batch")
        .collect(),
        [
            ("demographics", 5, 5, 0, 0, 0, 0),
            ("financial_ratios", 5, 0, 5, 0, 0, 0),
            ("geographic_data", 5, 4, 1, 0, 0, 0),
            ("loan_details", 5, 5, 0, 1, 1, 1),
            ("credit_history", 5, 0, 5, 0, 0, 0),
        ],
    )


def test_feature_drift(spark, data_dir):
    # Each training age has its own bin. One scoring age is in the first bin, one above them all.
    shared_bin_psi = (0.5 - 0.2) * math.log(0.5 / 0.2)
    empty_bin_psi = (0.0001 - 0.2) * math.log(0.0001 / 0.2)
    overflow_bin_psi = (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert_same_rows(
        features.feature_drift(spark, data_dir).filter("feature = 'age'").collect(),
        [("age", shared_bin_psi + 4 * empty_bin_psi + overflow_bin_psi, 37.4, 42.5)],
    )
