"""Tests for parsing multiple currency columns in one pass. All data is synthetic."""

from riskmill.operators.cleaning import clean_financials
from riskmill.operators.columns import create_small_dataframe
from riskmill.runtime import stage
from riskmill.schema import FINANCIALS
from tests.support import assert_same_rows, settings

JIT_METHOD_SIZE_LIMIT = 8000


def test_amount_parsing_codegen_stays_under_jit_limit(spark, capsys):
    valid_cases = {"$1,200.50": 1200.5, " -3e2\xa0": -300.0, " NaN ": None, None: None}
    invalid_values = ["12d", "", "1e999"]
    num_other_cols = len(FINANCIALS.money) - 1
    schema = ", ".join(f"{name} string" for name in FINANCIALS.money)
    rows = [
        (*["$7"] * num_other_cols, text) for text in (*valid_cases, *invalid_values)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        valid_df, quarantined_df = clean_financials(
            stage(create_small_dataframe(spark, rows, schema))
        )
        valid_df.explain("codegen")
    codegen = capsys.readouterr().out
    assert "Found 1 WholeStageCodegen" in codegen and "*(1) Generate" in codegen
    assert (
        int(codegen.split("maxMethodCodeSize:")[1].split(";")[0])
        < JIT_METHOD_SIZE_LIMIT
    )
    assert_same_rows(
        valid_df.collect(),
        [(*[7.0] * num_other_cols, amount) for amount in valid_cases.values()],
    )
    assert quarantined_df.columns == [*FINANCIALS.money, "unreadable"]
    rejected_values = [
        text for row in quarantined_df.collect() for text in row.unreadable.values()
    ]
    assert sorted(rejected_values) == sorted(invalid_values)
