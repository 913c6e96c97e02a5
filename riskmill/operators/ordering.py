"""Running totals, row numbers and lag values over groups too large for one task.

A window partitioned by model or branch sends that whole group to one task. These operators split
the rows into range partitions of similar size, run the window within each partition, and carry
results across partition boundaries through a table with one row per partition and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from riskmill.runtime import broadcast_if_small, checkpoint

_PARTITION_ID = "_slice"

SortOrder = Sequence[Column | str]


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    peaks: Mapping[str, Column] | None = None,
    slices: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each integer column in ``amounts``.

    These are the group's cumulative sum in ``order``, including the current row, and its total.
    For each of ``peaks``, ``<name>_so_far`` is the running maximum. Null is a valid group key.
    Rows that tie in ``order`` share a partition, so pre-aggregate heavy ties to avoid skew.
    ``slices`` is the number of partitions and defaults to the session's shuffle settings.
    """
    partitioned, peaks = _range_partition(rows, by, order, slices), peaks or {}
    group_window = Window.partitionBy(*by)
    prior_partitions = group_window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*by, _PARTITION_ID)
        .agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
            *(F.max(value).alias(name) for name, value in peaks.items()),
        )
        .select(
            struct(*by, _PARTITION_ID).alias("_part"),
            *(
                F.sum(name).over(prior_partitions).alias(f"_{name}_carried")
                for name in amounts
            ),
            *(
                F.max(name).over(prior_partitions).alias(f"_{name}_carried")
                for name in peaks
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    local_window = _cumulative_window([_PARTITION_ID, *by], order)
    cumulative_cols = {
        f"{name}_so_far": F.sum(amount).over(local_window)
        + zeroifnull(f"_{name}_carried")
        for name, amount in amounts.items()
    } | {
        f"{name}_so_far": greatest(F.max(value).over(local_window), f"_{name}_carried")
        for name, value in peaks.items()
    }
    keyed = partitioned.withColumn("_part", struct(*by, _PARTITION_ID))
    joined = keyed.join(broadcast_if_small(checkpoint(offsets)), "_part")
    return (
        _repartition_by_id(joined, partitioned)
        .withColumns(cumulative_cols)
        .select(*rows.columns, *cumulative_cols, *(f"{name}_total" for name in amounts))
    )


def windowed_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    peaks: Mapping[str, Column] | None = None,
    **amounts: Column,
) -> DataFrame:
    """Compute ``running_totals`` with plain windows, for groups known to fit in one task."""
    running_window = _cumulative_window(by, order)
    group_window = Window.partitionBy(*by)
    return rows.select(
        "*",
        *(
            F.sum(amount).over(running_window).alias(f"{name}_so_far")
            for name, amount in amounts.items()
        ),
        *(
            F.max(peaks[name]).over(running_window).alias(f"{name}_so_far")
            for name in peaks or ()
        ),
        *(
            F.sum(amount).over(group_window).alias(f"{name}_total")
            for name, amount in amounts.items()
        ),
    )


def with_lag(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``: ``column`` from the group's preceding row, or null for its first row."""
    partitioned = _range_partition(rows, by, order).withColumn("_group", struct(*by))
    # Only a partition's last group can continue into the next, so one row per partition is enough.
    last_rows = partitioned.groupBy(_PARTITION_ID).agg(
        F.max(struct("_group", *order, column)).alias("last")
    )
    boundary_rows = last_rows.select(
        lead(_PARTITION_ID).over(Window.orderBy(_PARTITION_ID)).alias(_PARTITION_ID),
        "last._group",
        col(f"last.{column}").alias("_carried"),
    )
    local_window = Window.partitionBy(*by, _PARTITION_ID).orderBy(*order)
    previous = when(row_number().over(local_window) == 1, col("_carried")).otherwise(
        lag(column).over(local_window)
    )
    joined = partitioned.join(
        broadcast_if_small(checkpoint(boundary_rows)), [_PARTITION_ID, "_group"], "left"
    )
    return _repartition_by_id(joined, partitioned).select(
        *rows.columns, previous.alias("previous")
    )


def _repartition_by_id(rows: DataFrame, partitioned: DataFrame) -> DataFrame:
    # By default a window hashes the partition IDs, giving some tasks several and others none.
    return rows.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _PARTITION_ID
    )


def _cumulative_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    ordered_window = Window.partitionBy(*by).orderBy(*order)
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _range_partition(
    rows: DataFrame, by: Sequence[str], order: SortOrder, slices: int | None = None
) -> DataFrame:
    # Range boundaries differ between evaluations, so checkpoint to keep partition IDs stable.
    partitioned = rows.repartitionByRange(*([slices] if slices else []), *by, *order)
    return checkpoint(partitioned.withColumn(_PARTITION_ID, spark_partition_id()))
