"""Jobs that ingest branch deliveries and full extracts from files into typed tables.

Each ``ingest_*`` job parses every file once and writes ``records`` partitioned by ``outcome``, so
accepted rows, quarantined records and unreadable files are in separate partitions. It returns the
accepted rows.
"""

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from riskmill.operators.columns import create_small_dataframe
from riskmill.operators.master import build_master
from riskmill.runtime import checkpoint, resolve_output_folder, run_concurrently
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CREDIT_HISTORY,
    DELIVERY,
    DEMOGRAPHICS,
    FINANCIALS,
    GEOGRAPHY,
    LOANS,
    SOURCES,
    Source,
    quoted,
)
from riskmill.sources import deliveries
from riskmill.sources.exports import write_table
from riskmill.sources.files import scan_source, with_discovered_columns
from riskmill.sources.records import RECORD_FAULT, RECORD_TEXT
from riskmill.sources.tables import land, read_delivery_files


def ingest_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest applications from all delivered CSV files, including the label where present."""
    return _ingest_source(spark, data_dir, output_dir, APPLICATIONS)


def ingest_demographics_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest demographics from all delivered CSV files, keeping income as a raw string."""
    return _ingest_source(spark, data_dir, output_dir, DEMOGRAPHICS)


def ingest_financial_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest financial records from all delivered JSON Lines files, parsing amounts as numbers."""
    return _ingest_source(spark, data_dir, output_dir, FINANCIALS)


def ingest_geographic_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest customers' regional data from all delivered XML files, keyed by ``geo_id``."""
    regions = _ingest_source(spark, data_dir, output_dir, GEOGRAPHY)
    return regions.withColumnRenamed(GEOGRAPHY.key, "geo_id")


def ingest_loan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest loans from the first sheet of each delivered workbook, parsing amounts as numbers."""
    return _ingest_source(spark, data_dir, output_dir, LOANS)


def ingest_credit_history_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest credit bureau records from all delivered Parquet files, whose schemas may differ."""
    return _ingest_source(spark, data_dir, output_dir, CREDIT_HISTORY)


def delivery_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``validation``: the status and record counts of each delivery's files."""
    files = read_delivery_files(spark, data_dir)
    records = deliveries.read_all_records(files)
    folder = resolve_output_folder(spark, output_dir, "delivery_validation")
    return write_table(
        deliveries.validate_deliveries(files, records), f"{folder}/validation"
    )


def customer_master_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master from all accepted deliveries, cleaning and joining per delivery."""
    parsed = deliveries.parse_deliveries(read_delivery_files(spark, data_dir))
    return build_master(parsed.sources, within=[DELIVERY])


def delivery_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined records and unreadable files with reasons, for the branches to correct."""
    return deliveries.get_findings(
        deliveries.read_all_records(read_delivery_files(spark, data_dir))
    )


def land_extracts(
    spark: SparkSession, extracts: Mapping[str, str], data_dir: str
) -> DataFrame:
    """Append full extracts, given as one folder per batch, to the six landed tables.

    Each folder contains ``application_metadata.csv``, ``loan_details.xlsx`` and so on, as single
    files or folders of part files. Invalid records go to ``quarantine``. Returns the landed and
    quarantined row counts. The load is idempotent: each landing is named by a hash of its batch
    and records, so an extract never lands twice and an interrupted run can be safely rerun.
    """
    tasks = (
        partial(_land_source, spark, batch, folder, data_dir, source)
        for batch, folder in extracts.items()
        for source in SOURCES
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def _ingest_source(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: Source
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, f"ingest_{source.name}")
    records = deliveries.read_records(read_delivery_files(spark, data_dir), source)
    return deliveries.accepted_rows(
        write_table(records, f"{folder}/records", "outcome"), source
    )


def _land_source(
    spark: SparkSession, batch: str, folder: str, data_dir: str, source: Source
) -> DataFrame:
    path = f"{folder}/{source.name}.{source.file_format}"
    resolved_source = with_discovered_columns(spark, path, source)
    metadata = {BATCH: lit(batch), "received_at": localtimestamp()}
    records = checkpoint(
        scan_source(spark, path, resolved_source).withColumns(metadata)
    )
    record_json = f"to_json(struct({', '.join(map(quoted, sorted(resolved_source.columns)))}, {RECORD_FAULT}))"
    checksum, total, invalid_count = records.selectExpr(
        f"sum(CAST(xxhash64({record_json}) AS decimal(28)))",
        "count(*)",
        f"count({RECORD_FAULT})",
    ).first()
    landing = (
        "extract-"
        + hashlib.sha256(f"{batch} {checksum} {total}".encode()).hexdigest()[:24]
    )
    is_valid = col(RECORD_FAULT).isNull()
    land(records.filter(~is_valid), f"{data_dir}/quarantine", source.name, landing)
    valid_rows = records.filter(is_valid).drop("file_name", RECORD_FAULT, RECORD_TEXT)
    land(valid_rows, data_dir, source.name, landing)
    schema = (
        f"source_name string, {BATCH} string, rows_read bigint, rows_quarantined bigint"
    )
    return create_small_dataframe(
        spark, [(source.name, batch, total - invalid_count, invalid_count)], schema
    )
