"""Reruns replace previous output without data loss."""

import pytest
from pyspark.errors import PySparkException

from riskmill.operators.columns import create_small_dataframe
from riskmill.sources.exports import read_csv_export, write_csv, write_table
from riskmill.sources.publishing import SUPERSEDED


def read_sorted_ids(spark, *paths):
    return sorted(row.id for row in spark.read.parquet(*map(str, paths)).collect())


def test_previous_output_is_archived_and_can_be_used_as_input(spark, tmp_path):
    previous_df = write_table(spark.range(3), f"{tmp_path}/table")
    write_table(previous_df.selectExpr("id + 10 AS id"), f"{tmp_path}/table/")
    assert read_sorted_ids(spark, tmp_path / "table") == [10, 11, 12]
    assert read_sorted_ids(spark, *(tmp_path / SUPERSEDED).iterdir()) == [0, 1, 2]


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_table(failing_df, f"{tmp_path}/table")
    assert read_sorted_ids(spark, tmp_path / "table") == [0, 1, 2]


@pytest.mark.parametrize("target", ["", "minutes.txt"], ids=["folder", "file"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(3), str(tmp_path / target))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]


@pytest.mark.parametrize("keep_others", [False, True])
def test_dynamic_partition_overwrite_applies_only_when_requested(
    spark, tmp_path, keep_others
):
    schema = "amount int, month string"
    output_dir = f"{tmp_path}/export"
    for rows in [(1, "25/01"), (2, "25/02")], [(3, "25/02"), (4, None)]:
        write_csv(
            create_small_dataframe(spark, rows, schema),
            output_dir,
            "month",
            keep_others,
        )
    expected = [(1, "25/01")] * keep_others + rows
    assert sorted(read_csv_export(spark, output_dir, schema).collect()) == expected
