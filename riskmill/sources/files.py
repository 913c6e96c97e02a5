"""Read a source from files in storage, such as a full extract of a lender's system.

These scans use Spark's built-in readers, which stream files of any size. JSON Lines and Parquet
files are splittable; multiline CSV, XML and workbooks are not, so large extracts in those formats
should arrive as multiple files. Records are validated by the same rules as delivered files, but an
unreadable file fails the scan because an incomplete extract is unusable.
"""

import math
import re
from dataclasses import replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, min_by

from riskmill.functions.text import is_blank_sql
from riskmill.operators.columns import nan_to_null, create_small_dataframe, trim_headers
from riskmill.schema import LANDING_COLUMNS, Source, to_ddl, quoted, require_columns
from riskmill.sources import records, text_formats
from riskmill.sources.deliveries import XML_ROW_TAG, parse_files, workbook_columns
from riskmill.sources.records import RECORD_FAULT, RECORD_TEXT

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
}
_CORRUPT_RECORD = "_damaged"
_MAX_COLUMNS = 10_000
_FILES_PER_TASK = 4000
_FILE_BYTES_PER_TASK = 16 * 1024 * 1024


def scan_source(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a file, folder or glob in the source's format, using its landed table's column types.

    ``record_fault`` is null for valid records; ``file_name`` and ``record_text`` help trace
    invalid ones. Undeclared columns are ignored, and missing columns are filled with nulls.
    """
    records_df = _SCANNERS[source.file_format](spark, path, source)
    return records_df.selectExpr(
        *map(quoted, source.columns), "file_name", RECORD_FAULT, RECORD_TEXT
    )


def with_discovered_columns(spark: SparkSession, path: str, source: Source) -> Source:
    """Return ``source`` with any extra columns found in its files, so that a scan keeps them.

    Extra columns are strings unless the files are Parquet. XML is limited to its declared elements.
    """
    match source.file_format:
        case "parquet":
            discovered = dict(spark.read.parquet(path, mergeSchema=True).dtypes)
        case "csv":
            discovered = {
                name: "string"
                for header, _ in _group_files_by_header(spark, path)
                for name in header
            }
        case "jsonl":
            keys_sql = "posexplode(json_object_keys(value)) AS (record_index, name)"
            discovered = _text_columns(spark.read.text(path).selectExpr(keys_sql))
        case "xlsx":
            discovered = _text_columns(workbook_columns(read_whole_files(spark, path)))
        case _:
            discovered = {}
    known = {*source.columns, *source.file_headers, *LANDING_COLUMNS}
    extra_columns = {
        name.strip(): dtype
        for name, dtype in discovered.items()
        if name.strip() not in known
    }
    return replace(source, columns={**source.columns, **extra_columns})


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``file_bytes`` of each file at a path, including empty files.

    Spark creates a partition for every 32 files, however small, and downstream stages would
    inherit that partitioning. Large sets of small files are therefore repartitioned by actual size.
    """
    binary_df = spark.read.load(path, format="binaryFile")
    # Join the paths in the JVM to fetch them in one Py4J call instead of one call per file.
    paths = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", binary_df._jdf.inputFiles()
    )
    paths = [
        re.sub("^file:/+", "file:/", unquote(file))
        for file in paths.split("\n")
        if file
    ]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(len(paths) / _FILES_PER_TASK)
    )
    file_count, total_bytes = (
        binary_df.coalesce(num_tasks)
        .selectExpr("count(*)", "zeroifnull(sum(length))")
        .first()
    )
    num_tasks = max(num_tasks, math.ceil(total_bytes / _FILE_BYTES_PER_TASK))
    files_df = binary_df.select("path", "content")
    if binary_df.rdd.getNumPartitions() > num_tasks:
        # The scan is ordered by size, so coalescing alone would put all large files in one task.
        files_df = files_df.coalesce(num_tasks).repartition(num_tasks, "path")
    if file_count < len(paths):
        # Spark lists empty files but never reads them.
        paths_df = create_small_dataframe(spark, zip(paths), "path string")
        empty_files_df = paths_df.join(
            binary_df.coalesce(num_tasks), "path", "left_anti"
        )
        files_df = files_df.union(empty_files_df.select("path", lit(b"")))
    return files_df.toDF("file_name", "file_bytes")


def _text_columns(names_df: DataFrame) -> dict[str, str]:
    positions_df = names_df.groupBy("name").agg(F.min("record_index").alias("place"))
    rows = positions_df.orderBy("place", "name").take(_MAX_COLUMNS + 1)
    if len(rows) > _MAX_COLUMNS:
        raise ValueError(f"The files have more than {_MAX_COLUMNS} different columns")
    return {row.name: "string" for row in rows}


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], list[str]]]:
    """Group CSV files by header. Collects no more paths than Spark's file index already holds."""
    groups = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0 AND value != ''")
        .selectExpr(
            "_metadata.file_path AS file",
            "value",
            "monotonically_increasing_id() AS line",
        )
        .groupBy("file")
        .agg(min_by("value", "line").alias("header"))
        .groupBy("header")
        .agg(collect_list("file").alias("files"))
        .collect()
    )
    escaped_paths = [
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in group.files]
        for group in sorted(groups)
    ]
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", False)
    return [
        (reader.csv(paths[0]).columns, paths) for paths in escaped_paths or [[path]]
    ]


def _scan_csv(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Scan each header group separately, since Spark's reader applies one header to all files."""
    dfs = (
        _scan_csv_files(spark, *group, source)
        for group in _group_files_by_header(spark, path)
    )
    return reduce(DataFrame.union, dfs)


def _scan_csv_files(
    spark: SparkSession, header: list[str], paths: list[str], source: Source
) -> DataFrame:
    # Disable column pruning so the reader detects extra fields whichever columns a query selects.
    raw_df = (
        spark.read.options(
            **_CSV_OPTIONS,
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
            columnPruning=False,
        )
        .schema(to_ddl(dict.fromkeys([*header, _CORRUPT_RECORD], "string")))
        .csv(paths)
    )
    line_sql = rf"btrim({_CORRUPT_RECORD}, '\r\n')"
    fault_sql = text_formats.csv_error_sql(
        line_sql, text_formats.csv_fields_sql(line_sql), str(len(header))
    )
    cells_df = _select_source_columns(
        raw_df, source, dict.fromkeys(source.columns, "string"), fault_sql
    )
    return records.convert_cells(records.replace_null_tokens(cells_df, source), source)


def _scan_json_lines(spark: SparkSession, path: str, source: Source) -> DataFrame:
    lines_df = (
        spark.read.text(path)
        .filter(f"NOT {is_blank_sql('value')}")
        .selectExpr("_metadata.file_path AS file_name", f"value AS {RECORD_TEXT}")
    )
    return text_formats.parse_json_records(lines_df, source)


def _scan_xml(spark: SparkSession, path: str, source: Source) -> DataFrame:
    _require_closed_roots(spark, path, [XML_ROW_TAG, *source.file_headers])
    raw_df = (
        spark.read.options(
            rowTag=XML_ROW_TAG, ignoreSurroundingSpaces=False, mode="FAILFAST"
        )
        .schema(to_ddl(dict.fromkeys(source.file_headers, "string")))
        .xml(path)
    )
    cells_df = _select_source_columns(
        raw_df, source, dict.fromkeys(source.columns, "string")
    )
    return records.convert_cells(records.require_elements(cells_df, source), source)


def _require_closed_roots(
    spark: SparkSession, path: str, inner_tags: list[str]
) -> None:
    """Raise on an unclosed root element, since the XML reader misses truncation between records."""
    outer_tags_df = (
        spark.read.text(path, lineSep="<")
        .selectExpr(
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            r"regexp_extract(value, r'^/?([^?!\s/>]+)[^>]*>') AS name",
            "value RLIKE '^/|^[^>]*/>' AS closes",
        )
        .filter(~col("name").isin("", *inner_tags))
    )
    is_closed = expr(
        "min_by(name, place) = max_by(name, place) AND max_by(closes, place) AS closed"
    )
    truncated = (
        outer_tags_df.groupBy("file").agg(is_closed).filter("NOT closed").first()
    )
    if truncated:
        raise ValueError(
            f"Cannot read {truncated.file}: its root element is not closed"
        )


def _scan_workbooks(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Parse each workbook in a single task; the format limits it to about a million rows."""
    return parse_files(read_whole_files(spark, path), source).filter(
        "IF(file_fault IS NULL, record_index IS NOT NULL,"
        " raise_error(concat('Cannot read ', file_name, ': ', file_fault)))"
    )


def _scan_parquet(spark: SparkSession, path: str, source: Source) -> DataFrame:
    return nan_to_null(
        _select_source_columns(
            spark.read.parquet(path, mergeSchema=True), source, source.columns
        )
    )


def _select_source_columns(
    df: DataFrame, source: Source, dtypes: dict[str, str], fault_sql: str = "NULL"
) -> DataFrame:
    """Select the source's columns from a scan by name and cast them to ``dtypes``."""
    df = trim_headers(df.selectExpr("*", "_metadata.file_path AS _file"))
    require_columns(df, source.file_headers[:1], f"Reading {source.name}")
    quoted_names = {name: quoted(name) for name in df.columns}
    raw_columns_sql = ", ".join(
        quoted_names[header] for header in source.file_headers if header in quoted_names
    )
    return df.selectExpr(
        *(
            f"CAST({quoted_names.get(header, 'NULL')} AS {dtypes[name]}) AS {quoted(name)}"
            for name, header in zip(source.columns, source.file_headers)
        ),
        "_file AS file_name",
        f"string({fault_sql}) AS {RECORD_FAULT}",
        f"coalesce({quoted_names.get(_CORRUPT_RECORD, 'NULL')}, to_json(struct({raw_columns_sql}))) AS {RECORD_TEXT}",
    )


_SCANNERS = {
    "csv": _scan_csv,
    "jsonl": _scan_json_lines,
    "xml": _scan_xml,
    "xlsx": _scan_workbooks,
    "parquet": _scan_parquet,
}
