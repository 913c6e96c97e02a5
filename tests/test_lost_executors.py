"""Results are unchanged when an executor's shuffle files and cached blocks are lost."""

import pytest

from riskmill.operators import skew
from riskmill.plans import cleaning, cleaning_sql, portfolio, portfolio_sql
from tests.support import assert_matches_sql


def simulate_executor_loss(spark):
    """Unregister the local executor's shuffle outputs and remove all cached RDD blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job, sql",
    [
        (cleaning.customer_master, cleaning_sql.CUSTOMER_MASTER),
        (portfolio.risk_band_migration, portfolio_sql.RISK_BAND_MIGRATION),
        (portfolio.manual_review_queue, portfolio_sql.MANUAL_REVIEW_QUEUE),
    ],
    ids=["lanes", "histories", "ranks"],
)
def test_result_is_recomputed_after_executor_loss(
    spark, sample_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 1)
    result_df = job(spark, sample_dir)
    # The first collect writes shuffle files that the second would normally reuse.
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sql, sample_dir)
