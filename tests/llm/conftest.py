"""Fixtures that configure Spark to exercise large-table code paths on small test data."""

import pytest

from riskmill import runtime
from tests.support import settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and use small Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcasting in both riskmill and Spark."""
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
