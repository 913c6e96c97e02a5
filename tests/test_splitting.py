"""Tests for split and fold sizes, unbiased sampling, and determinism across partitionings."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from riskmill.operators import splitting
from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.scaling import Scaler
from riskmill.plans import features, features_sql
from riskmill.sources.exports import read_json
from tests.support import assert_same_rows, run_sql


def split(df):
    return splitting.assign_stratified_split(splitting.with_draws(df)).drop(
        splitting.DRAW
    )


@pytest.mark.parametrize(
    "sizes, held_out",
    [
        ((85_405, 4_594), (17_081, 919)),
        ((2, 2), (1, 0)),
        ((1, 3), (0, 1)),
        ((6, 0), (2, 0)),
        ((0, 0), (0, 0)),
        ((5 * 10**17 + 1, 5), (10**17 + 1, 1)),
    ],
)
def test_held_out_sizes(sizes, held_out):
    assert splitting.held_out_sizes(dict(enumerate(sizes))) == dict(enumerate(held_out))


def test_balanced_weights():
    weights = splitting.balanced_weights({0: 68_324, 1: 3_675})
    assert weights == pytest.approx({0: 0.526894, 1: 9.795782})
    assert splitting.balanced_weights({0: 9, 1: 0}) == {0: 1.0}


def test_split_is_independent_of_order_and_partitioning(spark):
    df = spark.range(1003).selectExpr(
        "id DIV 2 AS customer_ref", "int(id % 10 = 0) AS defaulted"
    )
    baseline = split(df.coalesce(1)).collect()
    assert_same_rows(
        split(df.orderBy(desc("customer_ref")).repartition(7)).collect(), baseline
    )
    test_rows = [row for row in baseline if row.side == "test"]
    assert Counter(row.defaulted for row in test_rows) == {0: 181, 1: 20}
    assert statistics.mean(row.customer_ref for row in test_rows) == pytest.approx(
        250, abs=35
    )


def test_split_assigns_duplicate_rows_individually(spark):
    df = spark.range(75_000).selectExpr(
        "IF(id < 25001, 0, id) AS customer_ref", "0 AS defaulted"
    )
    counts = split(df).groupBy(col("customer_ref") == 0, "side").count().collect()
    counts = {(is_duplicate, side): count for is_duplicate, side, count in counts}
    assert counts[True, "test"] + counts[True, "train"] == 25_001
    assert counts[True, "test"] + counts[False, "test"] == 15_000
    assert counts[True, "test"] == pytest.approx(5_000, rel=0.05)


def test_random_draw_depends_on_null_position(spark):
    df = create_small_dataframe(spark, [(None, 5), (5, None)], "a int, b int")
    assert splitting.with_draws(df).select(splitting.DRAW).distinct().count() == 2


def test_folds_are_grouped_by_customer_and_stratified(spark):
    df = spark.range(700).selectExpr(
        "id % 302 AS customer_ref", "int(id % 17 = 0) AS defaulted"
    )
    fold_rows = splitting.assign_folds(df, 3).collect()
    assert len(fold_rows) == 700
    defaulters = {row.customer_ref for row in fold_rows if row.defaulted}
    assignments = {(row.customer_ref, row.fold) for row in fold_rows}
    assert len(assignments) == 302
    for stratum in (True, False):
        sizes = Counter(
            fold
            for customer, fold in assignments
            if (customer in defaulters) == stratum
        )
        assert (
            set(sizes) == {1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_scaler_uses_population_stddev_and_scales_constants_to_zero(spark):
    df = create_small_dataframe(
        spark, [(x, 0.1, None) for x in (1, 2, 3, 4)], "x int, same double, gap double"
    )
    scaler = Scaler.fit(df.repartition(3), df.columns)
    assert (scaler.means["x"], scaler.scales["x"]) == pytest.approx((2.5, 1.118034))
    assert {(row.same, row.gap) for row in scaler.transform(df).collect()} == {
        (0.0, None)
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_split_and_scaling_jobs_are_consistent(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    split_rows = features.stratified_split(spark, data_dir).collect()
    _, expected_sizes = run_sql(f"{features_sql.WITH_SPLITS} FROM sides", data_dir)
    counts = Counter((row.defaulted, row.side) for row in split_rows)
    assert_same_rows(
        [(k, counts[k, "train"], counts[k, "test"]) for k in (0, 1)], expected_sizes
    )

    scaled = features.standard_scaling(spark, data_dir, tmp_path).collect()
    assert_same_rows((row[:3] for row in scaled), split_rows)
    scaler = Scaler(**read_json(spark, f"{tmp_path}/scaler"))
    _, matrix = run_sql(features_sql.TRAINING_MATRIX, data_dir)
    for index, (name, mean) in enumerate(scaler.means.items(), start=2):
        train_values = [row[name] for row in scaled if row.side == "train"]
        assert (
            statistics.fmean(train_values),
            statistics.pstdev(train_values),
        ) == pytest.approx((0, 1), abs=1e-9)
        unscaled = sorted(row[name] * scaler.scales[name] + mean for row in scaled)
        assert unscaled == pytest.approx(sorted(row[index] for row in matrix), abs=1e-6)


def test_split_and_scaling_handle_empty_input(spark, empty_dir):
    assert features.stratified_split(spark, empty_dir).collect() == []
    assert features.standard_scaling(spark, empty_dir).collect() == []
