"""Unit tests for money parsing, category code lookups and risk bands."""

import math

import pytest

from riskmill.functions import codes
from riskmill.functions.money import LENIENT, MONEY_RULES
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.decisions import add_decisions
from riskmill.schema import literal
from tests.support import settings

REJECTED = math.inf

# Synthetic amounts mapped to the expected results of the lenient, strict and zero-fill rules.
MONEY_CASES = {
    "$1200": (1200.0, 1200.0, 1200.0),
    "$1,200.50": (1200.5, 1200.5, REJECTED),
    '"$1,200"': (1200.0, REJECTED, REJECTED),
    "-$35.5": (-35.5, -35.5, -35.5),
    "$-35.50": (-35.5, -35.5, -35.5),
    "\N{NO-BREAK SPACE}$\t1e3\N{EM SPACE}\n": (1000.0, 1000.0, 1000.0),
    "+.5": (0.5, 0.5, 0.5),
    "1.7e308": (1.7e308, 1.7e308, 1.7e308),
    " $NaN ": (None, None, None),
    None: (None, None, 0.0),
    **dict.fromkeys(
        [
            "",
            "$",
            ".",
            "abc",
            "12d",
            "(5)",
            "1_000",
            "0x1p3",
            "inf",
            "1e999",
            "1 2",
            "１２",
            "5\x1f",
        ],
        (REJECTED, REJECTED, REJECTED),
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
def test_money_rules(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_small_dataframe(
            spark, ((text,) for text in MONEY_CASES), "text string"
        )
        parse_exprs = (f"{rule.readings_sql(['text'])}[0]" for rule in MONEY_RULES)
        assert {
            row[0]: row[1:] for row in df.selectExpr("text", *parse_exprs).collect()
        } == MONEY_CASES
        assert dict(df.select("text", LENIENT.amount("text")).collect()) == {
            text: None if lenient == REJECTED else lenient
            for text, (lenient, *_) in MONEY_CASES.items()
        }


@pytest.mark.parametrize(
    "lookup, expected",
    [
        (
            codes.EMPLOYMENT,
            {"FT": "Full-time", "ft": "Unknown", "PT": "Unknown", None: "Unknown"},
        ),
        (
            codes.ANALYST_EMPLOYMENT,
            {"PT": "Part-time", "Self Emp": "Self Employed", "x": "x"},
        ),
        (
            codes.LOAN_TYPE,
            {"\xa0Home Loan\t": "Mortgage", "home  loan": "Unknown", "": "Unknown"},
        ),
        (codes.ANALYST_LOAN_TYPE, {"CC": "Credit Card", "auto": None, None: None}),
        (
            codes.ACCOUNT_STATUS,
            {"a01": "A01", "ACT-2": "Active2", "Active": None, "A01 ": None},
        ),
    ],
)
def test_lookups(spark, lookup, expected):
    df = create_small_dataframe(
        spark, ((value,) for value in expected), f"{lookup.column} string"
    )
    assert dict(df.select(lookup.column, lookup.standardized()).collect()) == expected


def test_strings_and_doubles_round_trip_as_sql_literals(spark):
    values = [
        "it's",
        "a\\b\\",
        '"\n',
        "${spark.app.name}",
        "é🙂",
        "",
        0.1 + 0.2,
        -math.inf,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_probability_at_threshold_maps_to_higher_band(spark):
    expected = {
        0.0: (0, "Low Risk", "AUTO-APPROVE"),
        math.nextafter(0.3, 0): (0, "Low Risk", "AUTO-APPROVE"),
        0.3: (0, "Medium Risk", "MANUAL REVIEW"),
        0.5: (0, "High Risk", "HIGH RISK - CAREFUL"),
        math.nextafter(0.5, 1): (1, "High Risk", "HIGH RISK - CAREFUL"),
        0.7: (1, "Very High Risk", "AUTO-REJECT"),
    }
    decisions_df = add_decisions(
        create_small_dataframe(spark, ((prob,) for prob in expected), "prob double")
    )
    assert {
        prob: tuple(decision) for prob, *decision in decisions_df.collect()
    } == expected


def test_missing_probability_is_never_approved(spark):
    decisions_df = add_decisions(
        create_small_dataframe(spark, [(None,), (math.nan,)], "prob double")
    ).drop("prob")
    assert set(decisions_df.collect()) == {(None, "Very High Risk", "AUTO-REJECT")}
