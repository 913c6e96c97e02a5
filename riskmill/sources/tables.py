"""Landed tables, each stored as a Parquet file or folder named ``<table>.parquet`` in a data folder.

Appendable tables have one partition per landing.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskmill.operators.columns import trim_headers
from riskmill.runtime import is_file, glob_paths, rename, run_concurrently
from riskmill.schema import (
    BATCH,
    DELIVERY_FILES,
    DELIVERY_FILES_SCHEMA,
    SCORE_LOG,
    SCORE_LOG_SCHEMA,
    SOURCES,
    Source,
    SourceTables,
)

LANDING = "landing"


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source(
    spark: SparkSession, data_dir: str, source: Source, batches: Sequence[str] = ()
) -> DataFrame:
    """Read a source's raw rows with their stored columns, optionally filtered to ``batches``."""
    df = trim_headers(read_landed_table(spark, data_dir, source.name).drop(LANDING))
    return df.filter(col(BATCH).isin(*batches)) if batches else df


def read_sources(spark: SparkSession, data_dir: str, *batches: str) -> SourceTables:
    """Read all six sources, keyed by name and optionally filtered to ``batches``."""
    dfs = run_concurrently(
        spark,
        *(partial(read_source, spark, data_dir, source, batches) for source in SOURCES),
    )
    return {source.name: df for source, df in zip(SOURCES, dfs)}


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of probabilities issued by production scorecards."""
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(table_path(data_dir, SCORE_LOG))


def read_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files delivered by branches, one row per file."""
    return spark.read.schema(DELIVERY_FILES_SCHEMA).parquet(
        table_path(data_dir, DELIVERY_FILES)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_increment: int | None,
) -> DataFrame:
    """Read a landed table as a file stream."""
    reader = spark.readStream.schema(schema)
    if files_per_increment is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    is_single_file = is_file(spark, table_path(data_dir, name))
    stream_df = reader.parquet(
        table_path(data_dir, "{" + name + "}" if is_single_file else name)
    )
    return stream_df.drop(LANDING)


def list_partitions(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's ``landing`` partition values in ascending order."""
    folders = glob_paths(spark, f"{table_path(data_dir, name)}/{LANDING}=*")
    return [folder.rpartition("=")[2] for folder in folders]


def land(rows: DataFrame, data_dir: str, name: str, landing: str) -> None:
    """Append rows to a table as a new ``landing`` partition, unless that partition already exists.

    Rows are staged and then renamed into place, so the append is atomic for readers and streams.
    Existing partitions are never overwritten.
    """
    spark = rows.sparkSession
    table_dir = table_path(data_dir, name)
    entries = [
        path.rpartition("/")[2] for path in glob_paths(spark, f"{table_dir}/[!._]*")
    ]
    if is_file(spark, table_dir) or not all(
        entry.startswith(f"{LANDING}=") for entry in entries
    ):
        raise ValueError(
            f"{table_dir} was not made by landing, so nothing can be added to it"
        )
    if f"{LANDING}={landing}" not in entries:
        staging_dir = f"{data_dir}/_drafts/{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir)
        rename(spark, staging_dir, f"{table_dir}/{LANDING}={landing}")


def read_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of all partitions; one file per partition is enough."""
    path = table_path(data_dir, name)
    reader = spark.read
    if sample_files := glob_paths(spark, f"{path}/{LANDING}=*/part-00000-*"):
        reader = reader.schema(
            spark.read.parquet(*sample_files, mergeSchema=True).schema
        )
    return reader.parquet(path)
