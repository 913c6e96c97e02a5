"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.runtime import file_sizes, is_file
from riskmill.sources.tables import table_path

_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` without transformations."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file to avoid processing it in one task."""
    docs = read_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    size = sum(file_sizes(spark, path).values()) if is_file(spark, path) else 0
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    return (
        docs.repartition(n_partitions, "doc_id")
        if n_partitions > 1 and size < _ROW_GROUP_BYTES
        else docs
    )
