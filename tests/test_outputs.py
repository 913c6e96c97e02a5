"""Tests for decision exports and database loads."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from riskmill.operators.columns import create_small_dataframe
from riskmill.plans import scorecards
from riskmill.sources.database import Database
from riskmill.sources.exports import read_csv_export, write_csv
from tests.support import assert_same_rows, read_csv_parts, settings


def test_csv_round_trip_is_exact(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        ",",
        "\r",
        "\n\n",
        "\r\n",
        "\t",
        "\0",
        "null",
        "é" * 70_000,
    ]
    rows = [
        (text, 0.1 + 0.2, datetime(2025, 3, 30, 2, 30, 0, 1), text) for text in texts
    ]
    df = create_small_dataframe(
        spark, [*rows, (None,) * 4], "a string, b double, c timestamp_ntz, d string"
    )
    write_csv(df, str(tmp_path))
    loaded_df = read_csv_export(spark, str(tmp_path), df.schema)
    assert sorted(loaded_df.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_decisions_are_exported_per_model_in_customer_order(
    spark, awkward_dir, sample_dir, tmp_path
):
    scorecards.lending_decisions(spark, awkward_dir, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        decisions = scorecards.lending_decisions(spark, sample_dir, tmp_path).collect()
    models = {row.model_name for row in decisions}
    headers = ["customer_id", "prob", "default", "risk_category", "recommendation"]
    casts = (int, float, int, str, str)
    for export, num_cols in [("predictions", 3), ("decisions", 5)]:
        assert len(list((tmp_path / export).glob("model_name=*"))) == len(models)
        for model in models:
            records = read_csv_parts(tmp_path / export / f"model_name={model}")
            assert list(records[0]) == headers[:num_cols]
            assert [
                tuple(
                    cast(text) if text else None
                    for cast, text in zip(casts, record.values())
                )
                for record in records
            ] == sorted(
                row[1 : 1 + num_cols] for row in decisions if row.model_name == model
            )


def test_model_comparison_is_written(spark, tiny_dir, tmp_path):
    report = scorecards.model_comparison(spark, tiny_dir, tmp_path).collect()
    exported_auc = {
        row["model_name"]: float(row["roc_auc"])
        for row in read_csv_parts(tmp_path / "metrics")
    }
    assert exported_auc == {row.model_name: row.roc_auc for row in report}


def test_load_is_retried_after_duplicate_task_commit(spark, tmp_path, monkeypatch):
    database = Database.embedded(spark, f"{tmp_path}/database")
    df = spark.range(20)
    original_save = DataFrameWriter.save
    attempts = []

    def save_with_duplicate_commit(writer, **options):
        original_save(writer, **options)
        attempts.append(options["dbtable"])
        if len(attempts) == 1:
            df.limit(5).write.jdbc(options["url"], options["dbtable"], "append")

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicate_commit)
    database.replace_table("numbers", df)
    assert attempts.count("numbers_staging") == 2
    assert_same_rows(database.read_table("numbers", df).collect(), df.collect())


def test_failed_load_preserves_existing_table(spark, tmp_path):
    database = Database.embedded(spark, f"{tmp_path}/database")
    database.replace_table("numbers", spark.range(20))
    failing_df = spark.range(100, 200).selectExpr(
        "IF(id < 199, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        database.replace_table("numbers", failing_df)
    assert_same_rows(
        database.read_table("numbers", spark.range(0)).collect(), zip(range(20))
    )


def test_jdbc_read_balances_partitions_with_hot_and_null_keys(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN id - 500 END AS customer",
        "IF(id % 50 = 0, NULL, timestampadd(MICROSECOND, id * 250001, TIMESTAMP_NTZ '2025-01-01'))"
        " AS received_at",
    )
    database = Database.embedded(spark, f"{tmp_path}/database")
    database.replace_table("loans", df)
    loaded_rows = (
        database.read_table("loans", df)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert_same_rows([row[:-1] for row in loaded_rows], df.collect())
    assert (
        max(Counter(row[-1] for row in loaded_rows).values())
        < 1.5 * 3000 / database.connections
    )


def test_database_uses_session_conf_and_omits_password_from_repr(spark):
    # Dummy URL and password; no connection is opened.
    options = {
        "url": "jdbc:postgresql://db.example/loans",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark, {f"spark.riskmill.jdbc.{name}": value for name, value in options.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(options["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
