"""Test monthly batch ingestion and exporting the master table directly from source files."""

from collections import defaultdict
from statistics import fmean

import pyarrow.compute as pc
import pytest

from riskmill import cli
from riskmill.plans import batches, cleaning, cleaning_sql, scoring
from riskmill.schema import EXPORTED_FEATURES, SOURCES
from tests import files, lender
from tests.support import assert_matches_sql, assert_same_rows, read_csv_parts


def build_reference_tables(data_dir):
    """Return the six source tables with valid deliveries appended, and delivery IDs by batch."""
    tables = {
        name: table.to_pylist() for name, table in lender.read_tables(data_dir).items()
    }
    files_by_delivery = defaultdict(list)
    deliveries_by_batch = defaultdict(list)
    for file in tables["delivery_files"]:
        files_by_delivery[file["delivery_id"]].append(file)
    for delivery_id, delivery_files in files_by_delivery.items():
        rows_by_source = {
            file["source_name"]: files.parse_valid_records(file)
            for file in delivery_files
        }
        if len(rows_by_source) == 6 and None not in rows_by_source.values():
            batch = f"score-{max(file['received_at'] for file in delivery_files):%Y-%m}"
            deliveries_by_batch[batch].append(delivery_id)
            for name in rows_by_source:
                tables[name] += [row | {"batch": batch} for row in rows_by_source[name]]
    return {source.name: tables[source.name] for source in SOURCES}, deliveries_by_batch


def test_batch_ingestion_is_idempotent_and_recovers_from_interruption(
    spark, sample_dir, bundle_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    store_dir = f"{tmp_path}/store"
    original_land = batches.land

    def run_job(files_dir):
        paths = sample_dir, output_dir, bundle_dir, store_dir, files_dir
        return batches.land_and_score_batches(spark, *paths)

    def fail_on_loan_details(df, directory, name, landing):
        if name == "loan_details":
            raise InterruptedError
        original_land(df, directory, name, landing)

    delivery_files = lender.read_tables(sample_dir)["delivery_files"].sort_by(
        "received_at"
    )
    first_run_df = run_job(
        lender.write_tables(
            tmp_path / "early",
            {"delivery_files": delivery_files[: len(delivery_files) // 2]},
        )
    )
    assert first_run_df.filter("scored_rows > 0").count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batches, "land", fail_on_loan_details)
        run_job(sample_dir)
    run_job(sample_dir)
    exported_files = sorted(output_dir.glob("decisions/*/*.csv"))
    summary = run_job(sample_dir).collect()
    assert sorted(output_dir.glob("decisions/*/*.csv")) == exported_files

    tables, deliveries_by_batch = build_reference_tables(sample_dir)
    reference_dir = lender.write_tables(tmp_path / "plain", tables)
    master_df = cleaning.customer_master(spark, store_dir)
    assert_matches_sql(master_df, cleaning_sql.CUSTOMER_MASTER, reference_dir)
    assert {row.batch for row in summary} == {"train", "score", *deliveries_by_batch}
    for row in summary:
        expected_counts = [
            sum(r["batch"] == row.batch for r in tables[source.name])
            for source in SOURCES
        ]
        assert row[1:8] == (len(deliveries_by_batch[row.batch]), *expected_counts)
        decisions = (
            read_csv_parts(output_dir / f"decisions/batch={row.batch}")
            if row.deliveries
            else []
        )
        assert row.scored_rows == sum(row[9:13]) == len(decisions)
        assert row.low_risk == sum(
            record["risk_category"] == "Low Risk" for record in decisions
        )
    held_back_count = (
        spark.read.parquet(f"{output_dir}/held_back")
        .select("delivery_id")
        .distinct()
        .count()
    )
    assert held_back_count + sum(map(len, deliveries_by_batch.values())) == len(
        pc.unique(delivery_files["delivery_id"])
    )

    largest_batch = max(summary, key=lambda row: row.deliveries)
    single_batch_tables = {
        name: [
            row | {"batch": "score"}
            for row in rows
            if row["batch"] == largest_batch.batch
        ]
        for name, rows in tables.items()
    }
    single_batch_dir = lender.write_tables(tmp_path / "alone", single_batch_tables)
    expected = scoring.score_and_decide(
        spark, single_batch_dir, bundle_dir=bundle_dir
    ).collect()
    predictions = read_csv_parts(
        output_dir / f"predictions/batch={largest_batch.batch}"
    )
    assert_same_rows(
        ((int(row["customer_id"]), float(row["prob"])) for row in predictions),
        (row[:2] for row in expected),
    )
    assert largest_batch.mean_prob == pytest.approx(fmean(row.prob for row in expected))


def test_reports_only_row_counts_without_deliveries(spark, awkward_dir, bundle_dir):
    summary = batches.land_and_score_batches(
        spark, awkward_dir, bundle_dir=bundle_dir
    ).collect()
    assert sum(row.loan_rows for row in summary) == 175
    assert {(row.deliveries, row.scored_rows, row.mean_prob) for row in summary} == {
        (0, 0, None)
    }


def test_export_joins_sources_and_reports_unreadable_files(spark, tmp_path):
    for source in SOURCES:
        (tmp_path / source.name).mkdir()
        for key in (1, 2):
            row = {source.key: key, "defaulted": 1, "education": 'a "b",\nc'}
            row |= {
                "loan_amount": "$1,200",
                "credit_score": 700.0 if key == 1 else None,
            }
            content = files.encode(source, lender.build_arrow_table(source.name, [row]))
            (tmp_path / source.name / f"part {key}").write_bytes(content)
    # Add synthetic truncated, empty and malformed files.
    (tmp_path / "loan_details" / "cut off").write_bytes(b"PK\x03\x04")
    (tmp_path / "demographics" / "empty").write_bytes(b"")
    (tmp_path / "demographics" / "faulty").write_text("age,cust_id\nold,1\n")

    source_args = [f"--{source.name}={tmp_path / source.name}" for source in SOURCES]
    cli.main(["export", *source_args, "--output", f"{tmp_path}/out"])
    master_rows = read_csv_parts(tmp_path / "out/master")
    columns = ["customer_ref", "default", "education", "loan_amount", "credit_score"]
    assert sorted([row[name] for name in columns] for row in master_rows) == [
        [key, "1", 'a "b",\nc', "1200.0", "700.0"] for key in "12"
    ]
    assert len(master_rows[0]) == 61
    assert (
        list(map(tuple, read_csv_parts(tmp_path / "out/features")))
        == [EXPORTED_FEATURES] * 2
    )
    quarantine_rows = spark.read.parquet(f"{tmp_path}/out/report/quarantine").collect()
    assert {row.file_name.split("/")[-1]: row.outcome for row in quarantine_rows} == {
        "cut off": "unreadable_file",
        "empty": "unreadable_file",
        "faulty": "quarantined",
    }
