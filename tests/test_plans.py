"""Tests for physical plan structure and cluster runtime requirements."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from riskmill import runtime
from riskmill.plans import cleaning, portfolio, quality, scorecards
from riskmill.schema import APPLICATIONS, FINANCIALS
from riskmill.sources import deliveries
from riskmill.sources.database import Database
from riskmill.sources.tables import read_delivery_files
from tests.support import physical_plan, settings


@pytest.fixture
def large_tables(spark):
    """Disable auto-broadcast to simulate large tables, and avoid truncating plan metadata."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with settings(spark, overrides):
        yield


def mock_cluster_session(conf_values):
    """Return a mock SparkSession on YARN with the given configuration."""
    sc = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    conf = SimpleNamespace(get=conf_values.get, getAll=conf_values)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_customer_master_shuffles_each_source_once_by_customer_key(
    spark, tiny_dir, large_tables
):
    plan = physical_plan(cleaning.customer_master(spark, tiny_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(customer_ref", plan)) == 6
    assert not re.search(r"SortMergeJoin \[batch|Python|Cartesian|NestedLoop", plan)


def test_report_prunes_columns_and_pushes_down_batch_filter(
    spark, tiny_dir, large_tables
):
    plan = physical_plan(portfolio.default_rate_by_segment(spark, tiny_dir))
    assert plan.count("EqualTo(batch,train)") == 6
    assert "officer_note" not in plan and "credit_score" not in plan


@pytest.mark.parametrize("job", [portfolio.class_balance, quality.join_coverage])
def test_join_statistics_are_computed_without_joins(spark, tiny_dir, large_tables, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert (
        "Join" not in plan and plan.count("Exchange hashpartitioning(customer_ref") == 1
    )


def test_preview_applies_group_limit_before_shuffle(spark, tiny_dir):
    plan = physical_plan(scorecards.decision_preview(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("source", [APPLICATIONS, FINANCIALS], ids=["csv", "jsonl"])
def test_text_files_are_read_without_python_udfs_or_shuffles(spark, tiny_dir, source):
    plan = physical_plan(
        deliveries.read_records(read_delivery_files(spark, tiny_dir), source)
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_delivery_file_bytes_are_scanned_once(
    spark, tiny_dir, large_tables, monkeypatch
):
    plans = []

    def record_plan_and_stage(df, **options):
        plans.append(physical_plan(df))
        return runtime.stage(df, **options)

    monkeypatch.setattr(deliveries, "stage", record_plan_and_stage)
    files_df = read_delivery_files(spark, tiny_dir)
    plans.append(
        physical_plan(
            deliveries.validate_deliveries(
                files_df, deliveries.read_all_records(files_df)
            )
        )
    )
    assert (
        len(re.findall(r"FileScan .*file_bytes.*delivery_files", "\n".join(plans))) == 1
    )


def test_only_tables_under_size_limit_are_broadcast(spark):
    small_df = spark.range(1000)
    large_df = spark.range(1000).selectExpr("repeat(string(id), 20000)")
    assert runtime.broadcast_if_small(small_df) is not small_df
    assert runtime.broadcast_if_small(large_df) is large_df


def test_cluster_uses_shared_storage_without_local_fallback():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_cluster_session({}))


def test_intermediate_tables_use_checkpoint_dir_from_session_conf(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    runtime.checkpoint(spark.range(3))
    staged_df = runtime.stage(spark.range(3))
    assert not list(tmp_path.rglob("part-*"))
    assert spark.conf.get("spark.checkpoint.dir") in staged_df.inputFiles()[0]


def test_cluster_does_not_fall_back_to_embedded_database():
    with pytest.raises(RuntimeError, match="spark.riskmill.jdbc.url"):
        Database.from_session(mock_cluster_session({}))


def test_concurrent_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = [lambda: sc.getLocalProperty("spark.jobGroup.id"), spark.range(3).count]
        assert runtime.run_concurrently(spark, *steps) == ["nightly", 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
