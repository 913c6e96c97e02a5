"""Writers for tables, reports and CSV exports. Each overwrites the previous run's output."""

import json
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from riskmill.operators.decisions import add_decisions
from riskmill.runtime import checkpoint, run_concurrently
from riskmill.sources.publishing import publish

# RFC 4180 with a header. Null is an empty field and an empty string is "", so both round-trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable, so each part file must be small enough for a single task.
_ROWS_PER_CSV_FILE = 2_000_000


def write_table(
    table: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``table`` as Parquet and return the written copy to avoid recomputation."""
    write = partial(table.write.parquet, mode="append", partitionBy=partition_by)
    publish(table.sparkSession, folder, write)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def write_csv(
    table: DataFrame,
    folder: str,
    partition_by: str | None = None,
    keep_others: bool = False,
) -> None:
    """Export ``table`` as CSV part files that preserve row order when sorted by file name.

    With ``keep_others``, only the partitions present in ``table`` are overwritten.
    """
    writer = table.write.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE)
    write = partial(writer.save, format="csv", mode="append", partitionBy=partition_by)
    publish(table.sparkSession, folder, write, keep_others)


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a ``write_csv`` export back losslessly."""
    # The default null token is empty, which would make the reader convert "" to null as well.
    options = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.options(**options, mode="FAILFAST").schema(schema).csv(folder)


def export_decisions(
    scores: DataFrame, folder: str, per: str | None = None, keep_others: bool = False
) -> DataFrame:
    """Write the compact ``predictions`` and full ``decisions`` CSVs in ascending customer order.

    ``per`` is an optional column to partition the output by. With ``keep_others``, existing
    partitions not present in ``scores`` are preserved. Returns the decisions.
    """
    partition_cols = [per] if per else []
    sort_cols = [*partition_cols, "customer_id"]
    # Use the partition ID as a tiebreaker so that one customer's rows can span multiple tasks.
    salted = scores.select(*sort_cols, "prob", spark_partition_id().alias("_origin"))
    decisions = add_decisions(
        checkpoint(salted.orderBy(*sort_cols, "_origin").drop("_origin"))
    )
    sorted_df = decisions.sortWithinPartitions(*sort_cols)
    export_df = sorted_df.withColumnRenamed("predicted_default", "default")
    predictions = export_df.select(*sort_cols, "prob", "default")
    run_concurrently(
        scores.sparkSession,
        lambda: write_csv(predictions, f"{folder}/predictions", per, keep_others),
        lambda: write_csv(export_df, f"{folder}/decisions", per, keep_others),
    )
    return decisions


def write_json(spark: SparkSession, content: dict[str, Any], folder: str) -> None:
    """Write a small dictionary, such as settings or fitted parameters, as JSON."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
    publish(spark, folder, json_df.write.mode("append").text)


def read_json(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read a dictionary written by ``write_json``."""
    return json.loads(spark.read.text(folder).first()[0])
