"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from riskmill import runtime
from riskmill.operators import encoding, skew
from riskmill.plans import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    portfolio,
    portfolio_sql,
)
from riskmill.schema import FINANCIALS, LOANS, SOURCES
from tests import lender
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def narrow_lanes(spark, monkeypatch):
    """Treat keys with a few dozen rows as hot, and force shuffle joins."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    with settings(spark, SHUFFLE_JOIN_CONF):
        yield


def create_skewed_df(spark, value_col, size, hot_rows=0):
    """Create a DataFrame with keys 1 to ``size - 1``, a null key and ``hot_rows`` rows of key 0."""
    key_expr = f"CASE WHEN id <= 0 THEN 0 WHEN id < {size} THEN id END AS key"
    return spark.range(1 - hot_rows, size + 1).selectExpr(
        key_expr, f"id AS {value_col}"
    )


@pytest.mark.parametrize(
    "hot_rows", [(200, 1, 0), (2, 200, 1), (1, 1, 200), (12, 11, 13), (0, 1, 200)]
)
def test_salted_join_matches_unsalted_join(spark, narrow_lanes, hot_rows):
    a, b, c = (
        create_skewed_df(spark, *args) for args in zip("abc", (40, 30, 20), hot_rows)
    )
    hot_keys_df = skew.find_hot_keys([a, b, c], ["key"])
    assert hot_keys_df.collect() == [(0,)]
    joined_df = skew.join_all([a, b], [c], ["key"], hot_keys_df)
    assert_same_rows(
        joined_df.collect(), a.join(b, "key").join(c, "key", "left").collect()
    )


def test_left_join_spreads_right_side_hot_key_across_tasks(spark):
    dfs = [
        create_skewed_df(spark, "a", 1000, 1),
        create_skewed_df(spark, "b", 2_000_000, 1_000_000),
    ]
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew.join_all(
            dfs[:1], dfs[1:], ["key"], skew.find_hot_keys(dfs, ["key"])
        )
        counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("key") == 0)
        )
        hot_row_counts = [count for _, count in counts_df.collect()]
    assert sum(hot_row_counts) == 1_000_000
    assert max(hot_row_counts) < 400_000


def test_salted_join_is_correct_for_arbitrary_hot_keys(spark, narrow_lanes):
    a = create_skewed_df(spark, "a", 40, 30)
    b = create_skewed_df(spark, "b", 30, 30)
    c = create_skewed_df(spark, "c", 20)
    joined_df = skew.join_all([a, b], [c], ["key"], spark.range(0, 60, 5).toDF("key"))
    assert_same_rows(
        joined_df.collect(), a.join(b, "key").join(c, "key", "left").collect()
    )


@pytest.mark.parametrize("value", ["id", "7"], ids=["different rows", "exact copies"])
def test_high_fanout_key_is_spread_across_tasks(spark, value):
    dfs = [
        spark.range(0, 300, 1, 1).selectExpr("0 AS key", f"{value} AS {n}")
        for n in "abc"
    ]
    joined_df = skew.join_all(
        dfs[:2], dfs[2:], ["key"], skew.find_hot_keys(dfs, ["key"])
    )
    agg_exprs = F.count("*"), F.sum(F.hash("a", "b", "c"))
    task_stats = joined_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
    unsalted_stats = (
        dfs[0].join(dfs[1], "key").join(dfs[2], "key").agg(*agg_exprs).first()
    )
    assert unsalted_stats == (300**3, sum(row[2] for row in task_stats))
    assert (
        sum(row[1] for row in task_stats)
        == 300**3
        > 4 * max(row[1] for row in task_stats)
    )


@pytest.mark.parametrize("sound_rows", [0, 2])
def test_hot_customer_with_quarantined_rows_is_retained(
    spark, tiny_dir, tmp_path, sound_rows
):
    tables = {
        name: table.to_pylist() for name, table in lender.read_tables(tiny_dir).items()
    }
    customers = [
        row["cust_id"] for row in tables["demographics"] if row["batch"] == "train"
    ]
    for customer, source in zip(filter(None, customers), (LOANS, FINANCIALS)):
        other_rows = [row for row in tables[source.name] if row[source.key] != customer]
        amounts = ["pending"] * 120_000 + ["$5"] * sound_rows
        tables[source.name] = other_rows + [
            {source.key: customer, source.money[0]: a} for a in amounts
        ]
    data_dir = lender.write_tables(tmp_path, tables)
    master_df = cleaning.customer_master(spark, data_dir)
    assert_matches_sql(master_df, cleaning_sql.CUSTOMER_MASTER, data_dir)
    train_row_count = sum(row.batch == "train" for row in master_df.collect())
    assert (
        train_row_count == portfolio.class_balance(spark, data_dir).first().master_rows
    )


def test_encoding_shuffle_joins_only_rare_values_of_high_cardinality_column(
    spark, narrow_lanes, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 2000)
    monkeypatch.setattr(encoding, "_CATEGORIES_PER_WINDOW", 100)
    df = spark.range(900).selectExpr(
        "id",
        "string(id % 5) AS employment_type",
        "string(IF(id < 300, id, id % 2)) AS education",
    )
    vocabulary_df = encoding.fit_vocabulary(
        df.filter("education != '1'"), df.columns[1:]
    )
    encoded_df = encoding.encode(df, runtime.checkpoint(vocabulary_df), df.columns[1:])
    plan = physical_plan(encoded_df)
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 1
    categories = sorted({row.education for row in df.collect()} - {"1"})
    assert_same_rows(
        encoded_df.collect(),
        (
            (n, n % 5, categories.index(text) if text != "1" else -1)
            for n, _, text in df.collect()
        ),
    )


def test_uniform_and_null_keys_are_not_flagged_as_hot(spark):
    keys_df = spark.range(600_000).selectExpr("IF(id % 2 = 0, id, NULL) AS key")
    assert skew.find_hot_keys([keys_df, keys_df], ["key"]) is None


def test_join_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="amount"):
        skew.join_all(
            [create_skewed_df(spark, "amount", 3)],
            [create_skewed_df(spark, "amount", 3)],
            ["key"],
            None,
        )


@pytest.mark.parametrize(
    "job, sql",
    [
        (cleaning.customer_master, cleaning_sql.CUSTOMER_MASTER),
        (features.category_vocabulary, features_sql.CATEGORY_VOCABULARY),
        (portfolio.risk_band_migration, portfolio_sql.RISK_BAND_MIGRATION),
        (audits.point_in_time_inputs, audits_sql.POINT_IN_TIME_INPUTS),
    ],
    ids=["master", "vocabulary", "migration", "point_in_time"],
)
def test_jobs_match_sql_with_hot_key_in_every_table(
    spark, narrow_lanes, tmp_path, job, sql
):
    tables = lender.make_edge_case_tables()
    for customer, source in enumerate(SOURCES, start=20):
        rows = tables[source.name]
        tables[source.name] = rows + [
            {**row, source.key: customer} for row in rows[:80]
        ]
    data_dir = lender.write_tables(tmp_path, tables)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_timeline_partition_size_is_bounded_with_one_shuffle_partition(
    spark, narrow_lanes, tmp_path, monkeypatch
):
    tables = lender.make_edge_case_tables()
    score_log = tables["score_log"]
    hot_rows = [
        {**row, "customer_id": 20, "score_id": 10**9 + i}
        for i, row in enumerate(score_log)
    ]
    data_dir = lender.write_tables(
        tmp_path, {**tables, "score_log": score_log + hot_rows}
    )
    monkeypatch.setattr(audits, "_TIMELINE_ROWS_PER_TASK", len(score_log) // 8)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        result_df = audits.point_in_time_inputs(spark, data_dir)
        partition_sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert_matches_sql(result_df, audits_sql.POINT_IN_TIME_INPUTS, data_dir)
    assert max(partition_sizes) <= len(score_log) // 4
