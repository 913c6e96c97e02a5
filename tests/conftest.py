"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskmill.models.selection import SelectionResult
from riskmill.plans.training import train_and_store
from riskmill.session import build_session
from tests import lender
from tests.models import SMALL_CANDIDATES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small lender tables filled with edge-case rows."""
    return lender.write_tables(
        tmp_path_factory.mktemp("awkward"), lender.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table exists but is empty."""
    return lender.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def trained(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> tuple[SelectionResult, Path]:
    """Train small candidate models on the sample; return the selection and output directory."""
    output_dir = tmp_path_factory.mktemp("trained")
    return (
        train_and_store(spark, sample_dir, str(output_dir), SMALL_CANDIDATES),
        output_dir,
    )


@pytest.fixture(scope="session")
def bundle_dir(trained: tuple[SelectionResult, Path]) -> str:
    return f"{trained[1]}/bundle"
