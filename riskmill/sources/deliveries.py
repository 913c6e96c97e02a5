"""Parse files delivered by branches, stored as bytes in a table with one file per row.

Files are distributed across tasks like any other rows. CSV and JSON Lines are parsed entirely in
the JVM; other formats are decoded in Python and cast in Spark. Corrupt files and records are
reported without failing the job.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from riskmill.functions.text import is_blank_sql
from riskmill.operators.columns import nan_to_null, replace_columns
from riskmill.runtime import broadcast_if_small, checkpoint, run_concurrently, stage
from riskmill.schema import (
    APPLICATIONS,
    DELIVERY,
    SOURCES,
    Source,
    SourceTables,
    to_ddl,
    literal,
    quoted,
)
from riskmill.sources import records, text_formats, unpack
from riskmill.sources.records import RECORD_FAULT, RECORD_TEXT

cloudpickle.register_pickle_by_value(unpack)

XML_ROW_TAG = "customer"

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
UNREADABLE_FILE = "unreadable_file"
NO_RECORDS = "no_records"

_FILE_COLUMNS = (DELIVERY, "file_id", "source_name", "file_name")
_FINDING_COLUMNS = (*_FILE_COLUMNS, "record_number", "reason", RECORD_TEXT, "outcome")

_DECODED_TEXT_SQL = "ltrim('\N{BYTE ORDER MARK}', make_valid_utf8(string(file_bytes)))"


class ParsedDeliveries(NamedTuple):
    """Accepted source rows, per-delivery validation results, and rejected records and files."""

    sources: SourceTables
    validation: DataFrame
    findings: DataFrame


def parse_files(files: DataFrame, source: Source) -> DataFrame:
    """Replace ``file_bytes`` with the parsed records, cast to the source's landing table types.

    Adds ``record_index`` and ``file_fault``. A file with no records produces one row with a null
    index.
    """
    return _PARSERS[source.file_format](files, source)


def workbook_columns(files: DataFrame) -> DataFrame:
    """Return the ``name`` and ``record_index`` of each workbook header cell in ``file_bytes``."""
    header = Source("header", "xlsx", {"name": "string"})
    return _unpack_records(files, header, unpack.workbook_header, ["string"]).dropna(
        subset=["name"]
    )


def read_records(files: DataFrame, source: Source) -> DataFrame:
    """Parse all records in the source's files, convert amounts to numbers and add an ``outcome``.

    Rejected rows report their position, error and raw content in ``record_number``, ``reason``
    and ``record_text``.
    """
    source_files = files.where(col("source_name") == source.name).select(
        *_FILE_COLUMNS, "file_bytes"
    )
    return records.convert_amounts(
        parse_files(source_files, source), source
    ).selectExpr(
        *_FILE_COLUMNS,
        *map(quoted, source.columns),
        "record_index + 1 AS record_number",
        f"coalesce(file_fault, IF(record_index IS NULL, NULL, {RECORD_FAULT})) AS reason",
        f"IF({RECORD_FAULT} IS NULL, NULL, {RECORD_TEXT}) AS {RECORD_TEXT}",
        f"""CASE WHEN file_fault IS NOT NULL THEN '{UNREADABLE_FILE}'
                 WHEN record_index IS NULL THEN '{NO_RECORDS}'
                 WHEN {RECORD_FAULT} IS NOT NULL THEN '{QUARANTINED}'
                 ELSE '{ACCEPTED}' END AS outcome""",
    )


def accepted_rows(source_records: DataFrame, source: Source) -> DataFrame:
    """Return valid records and their delivery IDs from a materialized ``read_records`` result."""
    return source_records.where(col("outcome") == ACCEPTED).selectExpr(
        DELIVERY, *map(quoted, source.columns)
    )


def validate_deliveries(files: DataFrame, records_by_source: SourceTables) -> DataFrame:
    """Return one row per delivery and source with the file status and record counts.

    A delivery is ``accepted`` when all six files are present and readable.
    """
    expected = files.select(
        DELIVERY,
        explode(lit([source.name for source in SOURCES])).alias("source_name"),
        lit(None).cast("string").alias("outcome"),
    )
    outcomes = (table.select(*expected.columns) for table in records_by_source.values())
    status_sql = f"""
        CASE WHEN count(outcome) = 0 THEN 'absent'
             WHEN bool_or(outcome = '{UNREADABLE_FILE}') THEN 'unreadable' ELSE 'ok' END"""
    return (
        reduce(DataFrame.union, outcomes, expected)
        .groupBy(DELIVERY, "source_name")
        .agg(
            expr(f"{status_sql} AS file_status"),
            expr(f"count_if(outcome = '{ACCEPTED}') AS rows_read"),
            expr(f"count_if(outcome = '{QUARANTINED}') AS rows_quarantined"),
        )
        .withColumn(
            "accepted",
            expr("every(file_status = 'ok')").over(Window.partitionBy(DELIVERY)),
        )
    )


def read_all_records(files: DataFrame) -> SourceTables:
    """Apply ``read_records`` to all six sources with a single scan of the file contents.

    Input not yet partitioned by source is staged that way, so each parser reads only its partition.
    """
    if not all("/source_name=" in path for path in files.inputFiles() or [""]):
        known_files = files.where(
            col("source_name").isin([source.name for source in SOURCES])
        )
        files = stage(
            known_files.select(*_FILE_COLUMNS, "file_bytes"), partition_by="source_name"
        )
    tables = run_concurrently(
        files.sparkSession, *(partial(read_records, files, s) for s in SOURCES)
    )
    return {source.name: table for source, table in zip(SOURCES, tables)}


def get_findings(records_by_source: SourceTables) -> DataFrame:
    """Return all quarantined records and unreadable files with their location, text and reason."""
    # Use explode instead of a filter, as predicate pushdown would repeat all of the parsing.
    non_null_reason_sql = "explode(array_compact(array(reason))) AS reason"
    columns = [
        non_null_reason_sql if name == "reason" else name for name in _FINDING_COLUMNS
    ]
    return reduce(
        DataFrame.union,
        (table.selectExpr(*columns) for table in records_by_source.values()),
    )


def materialize_records(records_by_source: SourceTables) -> SourceTables:
    """Checkpoint the parsed records so that repeated reads do not parse the files again."""
    spark = records_by_source[APPLICATIONS.name].sparkSession
    tables = run_concurrently(
        spark, *(partial(checkpoint, table) for table in records_by_source.values())
    )
    return dict(zip(records_by_source, tables))


def parse_deliveries(files: DataFrame) -> ParsedDeliveries:
    """Parse each file once, validate the deliveries and select the rows for the master table."""
    records_by_source = materialize_records(read_all_records(files))
    validation = checkpoint(validate_deliveries(files, records_by_source))
    sources = {
        source.name: accepted_rows(records_by_source[source.name], source)
        for source in SOURCES
    }
    # Every master row comes from an application, so only applications need to be filtered.
    accepted = validation.where(
        col("accepted") & (col("source_name") == APPLICATIONS.name)
    )
    sources[APPLICATIONS.name] = sources[APPLICATIONS.name].join(
        broadcast_if_small(accepted.select(DELIVERY)), DELIVERY, "left_semi"
    )
    return ParsedDeliveries(sources, validation, get_findings(records_by_source))


def _parse_csv(files: DataFrame, source: Source) -> DataFrame:
    fields = text_formats.csv_fields_sql("get(_lines, 0)")
    positions = (
        f"int(nullifzero(array_position(_header, {literal(h)})))"
        for h in source.file_headers
    )
    error_sql = f"""
        CASE WHEN NOT is_valid_utf8(string(file_bytes)) THEN 'not UTF-8 text'
             WHEN _positions[0] IS NULL THEN 'no column {source.key}' END"""
    lines_df = (
        files.selectExpr(
            "*", f"{text_formats.csv_lines_sql(_DECODED_TEXT_SQL)} AS _lines"
        )
        .selectExpr(
            "*",
            f"transform({fields}, f -> {text_formats.unquote_field_sql('f')}) AS _header",
        )
        .selectExpr(
            "*",
            f"array({', '.join(positions)}) AS _positions",
            "size(_header) AS _width",
        )
        .selectExpr(
            "*",
            f"{error_sql} AS file_fault",
            "filter(_lines, (_, i) -> i > 0) AS _records",
        )
        .drop("file_bytes", "_lines", "_header")
    )
    return text_formats.parse_csv_records(
        _explode_records(lines_df, RECORD_TEXT), source
    )


def _parse_json_lines(files: DataFrame, source: Source) -> DataFrame:
    lines_sql = (
        rf"filter(split({_DECODED_TEXT_SQL}, '\n'), line -> NOT {is_blank_sql('line')})"
    )
    lines_df = (
        files.selectExpr("*", f"{lines_sql} AS _records")
        .selectExpr("*", "IF(size(_records) = 0, 'no JSON lines', NULL) AS file_fault")
        .drop("file_bytes")
    )
    return text_formats.parse_json_records(
        _explode_records(lines_df, RECORD_TEXT), source
    )


def _parse_xml(files: DataFrame, source: Source) -> DataFrame:
    unpacker = partial(unpack.xml_records, row_tag=XML_ROW_TAG)
    cells = _unpack_records(
        files, source, unpacker, ["string"] * len(source.columns)
    ).drop("_record")
    return records.convert_cells(records.require_elements(cells, source), source)


def _parse_parquet(files: DataFrame, source: Source) -> DataFrame:
    types = list(source.columns.values())
    return nan_to_null(
        _unpack_records(files, source, unpack.parquet_records, types).drop("_record")
    )


def _parse_workbook(files: DataFrame, source: Source) -> DataFrame:
    types = ["struct<text string, is_number boolean>"] * len(source.columns)
    cells = _unpack_records(files, source, unpack.workbook_records, types)
    text_df = replace_columns(
        cells, {name: f"{quoted(name)}.text" for name in source.columns}
    )
    numeric_cell_checks = {
        f"{name} is not a numeric cell": (
            f"{quoted(name)} IS NOT NULL AND NOT _record.{quoted(header)}.is_number"
        )
        for (name, dtype), header in zip(source.columns.items(), source.file_headers)
        if dtype != "string"
    }
    flagged_df = records.flag_faults(
        records.replace_null_tokens(text_df, source), numeric_cell_checks
    )
    return records.convert_cells(flagged_df.drop("_record"), source)


def _unpack_records(
    files: DataFrame, source: Source, unpacker: unpack.Unpacker, types: list[str]
) -> DataFrame:
    record_type = StructType.fromDDL(to_ddl(dict(zip(source.file_headers, types))))
    schema = (
        StructType(list(files.drop("file_bytes").schema))
        .add("file_fault", StringType())
        .add("_records", ArrayType(record_type))
    )
    map_fn = partial(
        unpack.unpack_batches, unpacker=unpacker, record_type=to_arrow_type(record_type)
    )
    return _explode_records(files.mapInArrow(map_fn, schema), "_record").selectExpr(
        "*",
        f"to_json(_record) AS {RECORD_TEXT}",
        f"string(NULL) AS {RECORD_FAULT}",
        *(
            f"_record.{quoted(header)} AS {quoted(name)}"
            for name, header in zip(source.columns, source.file_headers)
        ),
    )


def _explode_records(files: DataFrame, name: str) -> DataFrame:
    records_sql = "IF(file_fault IS NULL, _records, NULL)"
    exploded = files.selectExpr(
        "*", f"posexplode_outer({records_sql}) AS (record_index, {name})"
    )
    return exploded.drop("_records")


_PARSERS = {
    "csv": _parse_csv,
    "jsonl": _parse_json_lines,
    "xml": _parse_xml,
    "xlsx": _parse_workbook,
    "parquet": _parse_parquet,
}
