"""Track which applicants have a complete record as data arrives from the six sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    expr,
    greatest,
    least,
    size,
    when,
)

from riskmill.runtime import resolve_output_folder
from riskmill.schema import BATCH, CUSTOMER, SOURCES
from riskmill.sources.tables import stream_table
from riskmill.streaming.increments import upsert_aggregate


def stream_application_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Track received sources, pending sources and completion time per batch and customer.

    The state holds each source's earliest arrival time, which is unaffected by duplicate or
    out-of-order rows, so no stream-stream join is needed.
    """
    arrival_dfs = (
        stream_table(
            spark, data_dir, source.name, source.landed_schema, files_per_increment
        )
        .dropna(subset=[source.key])
        .selectExpr(
            f"{source.key} AS {CUSTOMER}",
            BATCH,
            f"'{source.name}' AS source",
            "received_at",
        )
        for source in SOURCES
    )
    names = sorted(source.name for source in SOURCES)
    first_arrivals_df = (
        reduce(DataFrame.union, arrival_dfs)
        .groupBy(CUSTOMER, BATCH)
        .agg(
            *(expr(f"min(IF(source = '{n}', received_at, NULL)) AS {n}") for n in names)
        )
    )
    sources_seen = size(array_compact(array(*names)))
    status_df = first_arrivals_df.select(
        BATCH,
        CUSTOMER,
        sources_seen.alias("sources_seen"),
        concat_ws(",", *(when(col(name).isNull(), name) for name in names)).alias(
            "awaited"
        ),
        least(*names).alias("first_received_at"),
        when(sources_seen == len(names), greatest(*names)).alias("completed_at"),
    )
    folder = resolve_output_folder(spark, output_dir, "stream_application_assembly")
    return upsert_aggregate(status_df, folder, (CUSTOMER, BATCH))
