"""Tests that streaming jobs match batch results for any input chunking and recover from failure."""

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskmill.operators.columns import create_small_dataframe
from riskmill.plans import ingest
from riskmill.sources.deliveries import parse_deliveries
from riskmill.sources.tables import read_delivery_files
from riskmill.streaming import assembly, assembly_sql, deliveries, scores, scores_sql
from riskmill.streaming.increments import IncrementalTable
from tests import lender
from tests.support import assert_matches_sql, assert_same_rows

NUM_CHUNKS = 3


def iter_partitions(table: pa.Table, column: str) -> Iterator[tuple[str, pa.Table]]:
    """Partition a table by a column, yielding (Spark-style directory name, partition) pairs."""
    for value in table[column].unique().to_pylist():
        escaped = value.replace("/", "%2F").replace("=", "%3D")
        yield f"{column}={escaped}", table.filter(
            pc.field(column) == value
        ).drop_columns(column)


@pytest.fixture(params=[False, True], ids=["flat", "partitioned"])
def arrive(request):
    """Return a function that writes chunks of each shuffled table to a landing directory."""

    def write_chunks(
        data_dir: str, landing_dir: Path, *chunks: int, prefix: str = "piece"
    ) -> str:
        for name, table in lender.read_tables(data_dir).items():
            indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
            key = next(
                c
                for c in ("batch", "source_name", "model_name")
                if c in table.column_names
            )
            for chunk in chunks:
                rows = table.take(pa.array(indices[chunk::NUM_CHUNKS], pa.int64()))
                for subdir, part in (
                    iter_partitions(rows, key) if request.param else [("", rows)]
                ):
                    target_dir = landing_dir / f"{name}.parquet" / subdir
                    target_dir.mkdir(parents=True, exist_ok=True)
                    pq.write_table(part, target_dir / f"{prefix}-{chunk}.parquet")
        return str(landing_dir)

    return write_chunks


def run_and_fail_before_commit(monkeypatch, job):
    """Run the job, failing it after a micro-batch is written but before Spark commits it."""
    original_store = IncrementalTable.store

    def store_and_fail(*args):
        original_store(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "store", store_and_fail)
        job()


@pytest.mark.parametrize(
    "job, sql",
    [
        (scores.stream_decision_upsert, scores_sql.CURRENT_DECISIONS),
        (scores.stream_daily_risk_counts, scores_sql.DAILY_RISK_COUNTS),
        (assembly.stream_application_assembly, assembly_sql.APPLICATION_STATUS),
    ],
    ids=["decisions", "daily_counts", "assembly"],
)
def test_streams_match_sql_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, arrive, job, sql
):
    def run(*chunks):
        landing_dir = arrive(awkward_dir, tmp_path / "landing", *chunks)
        return job(spark, landing_dir, tmp_path / "output", files_per_increment=2)

    run(0)
    run_and_fail_before_commit(monkeypatch, lambda: run(1))
    assert_matches_sql(run(2), sql, awkward_dir)
    assert_matches_sql(run(), sql, awkward_dir)


def test_daily_counts_state_stores_only_event_ids(spark, tiny_dir, tmp_path):
    scores.stream_daily_risk_counts(spark, tiny_dir, tmp_path)
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert state_df.schema["key"].dataType.names == ["score_id"]
    assert "prob" not in state_df.schema.simpleString()


def test_upsert_result_is_unaffected_by_snapshots_and_replayed_batches(spark, tmp_path):
    batches = [
        create_small_dataframe(spark, [(0, n), (n + 1, n)], "key int, value int")
        for n in range(3)
    ]
    table = IncrementalTable(
        spark, str(tmp_path), batches[0].schema, ("key",), snapshot_every=2
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2):
        table.store(batches[batch_id], batch_id)
    assert sorted(table.read().collect()) == [(0, 2), (1, 0), (2, 1), (3, 2)]
    assert {
        Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()
    } == {
        "1-snapshot",
        "2-changes",
    }


def test_deliveries_are_scored_once_when_complete(
    spark, sample_dir, trained, tmp_path, monkeypatch, arrive
):
    selection, model_dir = trained
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def run(*chunks):
        data_dir = arrive(sample_dir, landing_dir, *chunks)
        return deliveries.stream_delivery_scoring(
            spark, data_dir, output_dir, f"{model_dir}/bundle"
        )

    parsed = parse_deliveries(read_delivery_files(spark, sample_dir))
    batch_scores = deliveries.score_deliveries(
        selection.bundle, parsed.sources
    ).collect()
    master_df = ingest.customer_master_from_files(spark, sample_dir).select(
        "delivery_id", "customer_ref"
    )
    assert_same_rows((row[:2] for row in batch_scores), master_df.collect())

    partial_scores = run(0, 1).collect()
    assert 0 < len(partial_scores) < len(batch_scores)
    state_df = spark.read.format("statestore").load(f"{output_dir}/checkpoint")
    assert "binary" not in state_df.schema.simpleString()
    run_and_fail_before_commit(monkeypatch, lambda: run(2))
    arrive(sample_dir, landing_dir, *range(NUM_CHUNKS), prefix="resent")
    assert_same_rows(run().collect(), batch_scores)

    latest_status = spark.read.parquet(
        str(max((output_dir / "status").iterdir()))
    ).collect()
    num_files = read_delivery_files(spark, sample_dir).count()
    assert sum(row.surplus_files for row in latest_status) == num_files
    absent_df = parsed.validation.filter("file_status = 'absent'").select(
        "delivery_id", "source_name"
    )
    pending = (
        spark.read.parquet(f"{output_dir}/waiting")
        .select("delivery_id", "awaited")
        .collect()
    )
    assert pending and sorted(pending) == sorted(absent_df.collect())
    unreadable_df = spark.read.parquet(f"{output_dir}/validation").filter(
        "file_status = 'unreadable'"
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").filter(
        "outcome = 'unreadable_file'"
    )
    assert unreadable_df.count() == quarantined_df.count() > 0
