"""Check exact order statistics against reference values computed in Python."""

import math
import random
import statistics

import pytest

from riskmill import runtime
from riskmill.operators import quantiles
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.quantiles import (
    fill_with_medians,
    median_values,
    order_statistics,
)
from tests.support import assert_same_rows, physical_plan, settings


@pytest.mark.parametrize("few_searches", [5000, 3], ids=["fetched", "stored"])
def test_medians_are_exact_for_any_distribution(spark, monkeypatch, few_searches):
    monkeypatch.setattr(quantiles, "_FEW_SEARCHES", few_searches)
    rng = random.Random(1)
    samplers = {
        "spread": lambda: rng.gauss(0, 1) * 10 ** rng.randrange(-300, 300),
        "crowded": lambda: 1e9 + rng.choice([1e5, 1, 1e-4, 1e-4, 1e-4]) * rng.random(),
        "tied": lambda: rng.choice([1.0, 1.0, 1.0000001, 7.0]),
        "tiny": lambda: rng.randrange(-9, 99) * 4 * math.ulp(0.0),
        "huge": lambda: rng.choice(
            [math.inf, -math.inf, rng.uniform(1.7e308, 1.79e308)]
        ),
        "gaps": lambda: rng.choice([None, math.nan, -rng.random()]),
    }
    columns = {
        name: [sampler() for _ in range(3000)] for name, sampler in samplers.items()
    }
    df = create_small_dataframe(
        spark, zip(*columns.values()), " double, ".join(columns) + " double"
    )
    for name, median in median_values(df.repartition(5), list(columns)).items():
        values = [
            value
            for value in columns[name]
            if value is not None and not math.isnan(value)
        ]
        low = statistics.median_low(values)
        high = statistics.median_high(values)
        assert median == low / 2 + high / 2, name


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), *range(2**62, 2**62 + 999), 2**63 - 1]
    df = create_small_dataframe(spark, ((value,) for value in values), "value bigint")
    positions = {"least": "1", "inner": "400", "greatest": "n", "beyond": "n + 1"}
    result = order_statistics(df, ["value"], positions).first()
    assert result == ("value", values[0], values[399], values[-1], None)


@pytest.mark.parametrize(
    "window_rows, broadcast_bytes, operator",
    [(100, 0, "Window"), (5, 10_000, "BroadcastHashJoin"), (5, 0, "SortMergeJoin")],
)
def test_imputes_missing_values_with_group_median(
    spark, monkeypatch, window_rows, broadcast_bytes, operator
):
    monkeypatch.setattr(quantiles, "_ROWS_PER_WINDOW", window_rows)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    observed = [("even", x) for x in (1.0, 2.0, 3.0, 4.0)] + [
        ("odd", 5 + x / 1e6) for x in range(5)
    ]
    missing = [("even", None), ("odd", math.nan), ("none", math.nan)]
    df = create_small_dataframe(spark, observed + missing, "g string, x double")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        imputed_df = fill_with_medians(df, ["x"], ["g"])
        assert operator in physical_plan(imputed_df)
        expected = [*observed, ("even", 2.5), ("odd", 5.000002), ("none", None)]
        assert_same_rows(imputed_df.collect(), expected)
