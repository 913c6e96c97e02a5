"""Hot key detection and skew-aware joins.

Adaptive execution splits a skewed partition only in the first join of a chain on one key, never on
the nullable side of an outer join, and never where a few rows fan out. ``join_all`` covers all
three with a grid of salt buckets per hot key, with one axis per table: a row is salted on its own
table's axis and replicated along the others, so every combination matches in exactly one bucket.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from riskmill.runtime import (
    broadcast_if_small,
    checkpoint,
    is_broadcastable,
    run_concurrently,
)

ROWS_PER_LANE = 50_000
_MAX_SALT_BUCKETS = 10_000

# Expected number of sampled rows for a key that fills one salt bucket.
_SAMPLE_HITS_PER_BUCKET = 100


def find_hot_keys(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame | None:
    """Return the keys whose join output can exceed one salt bucket, or None if there are none."""
    return _materialize_hot_keys(
        _count_rows(tables, on).filter(f"_joined > {ROWS_PER_LANE}").select(*on)
    )


def find_frequent_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Like ``find_hot_keys``, but uses a small sample, which suffices when there is no fan-out."""
    rate = min(1.0, _SAMPLE_HITS_PER_BUCKET / ROWS_PER_LANE)
    counts = df.select(*on).sample(fraction=rate, seed=0).dropna().groupBy(*on).count()
    return _materialize_hot_keys(
        counts.filter(col("count") > rate * ROWS_PER_LANE).select(*on)
    )


def join_all(
    required: Sequence[DataFrame],
    optional: Sequence[DataFrame],
    on: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Inner-join the ``required`` tables, then left-join the ``optional`` ones, all on one key.

    ``hot_keys`` only affects partitioning: any set of distinct keys gives the same result,
    because salt buckets are sized from the actual join input. Null keys never match, and
    duplicate keys fan out.
    """
    tables, on = [*required, *optional], list(on)
    non_key_columns = [
        name for table in tables for name in table.columns if name not in on
    ]
    duplicates = sorted(
        {name for name in non_key_columns if non_key_columns.count(name) > 1}
    )
    if duplicates:
        raise ValueError(
            f"More than one table has the column(s): {', '.join(duplicates)}"
        )
    if hot_keys is None:
        return _chain_joins(tables, len(required), on)

    non_skewed = [table.join(hot_keys, on, "left_anti") for table in tables]
    skewed = [table.join(hot_keys, on, "left_semi") for table in tables]
    joined = _chain_joins(non_skewed, len(required), on)
    return joined.unionByName(_salted_join(skewed, len(required), on))


def join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left-join a materialized ``lookup`` table with few rows per key, avoiding hot key skew.

    The lookup is broadcast if its measured size is small. Otherwise only its hot keys are
    broadcast, and just the rows of the remaining keys are shuffled.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), on, "left")
    hot_keys = find_frequent_keys(df, [on])
    if hot_keys is None:
        return df.join(lookup, on, "left")
    hot_lookup = broadcast_if_small(checkpoint(hot_keys.join(lookup, on, "left")))
    non_skewed_joined = df.join(hot_keys, on, "left_anti").join(lookup, on, "left")
    return df.join(hot_lookup, on).union(non_skewed_joined)


def _chain_joins(
    tables: Sequence[DataFrame], required: int, on: list[str]
) -> DataFrame:
    joined = tables[0]
    for index, table in enumerate(tables[1:], start=1):
        # Force a sort-merge join: every table grows with the data, so don't broadcast on estimates.
        joined = joined.join(
            table.hint("merge"), on, "inner" if index < required else "left"
        )
    return joined


def _salted_join(
    tables: Sequence[DataFrame], required: int, on: list[str]
) -> DataFrame:
    # Salt by row ID to spread exact duplicates too. Checkpoint it to keep retries deterministic.
    with_ids = (
        table.withColumn("_row", monotonically_increasing_id()) for table in tables
    )
    checkpointed = run_concurrently(
        tables[0].sparkSession, *(partial(checkpoint, t) for t in with_ids)
    )
    grids = broadcast_if_small(checkpoint(_build_salt_grids(checkpointed, on)))
    salted = [
        _replicate_with_salt(table.join(grids, on), axis)
        for axis, table in enumerate(checkpointed)
    ]
    salted = [salted[0], *(table.drop("_counts") for table in salted[1:])]
    # The join fans out, so adaptive execution must not coalesce partitions by input size.
    num_partitions = int(grids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = [table.repartition(num_partitions, *on, "_lane") for table in salted]
    axes = range(len(tables))
    # A salt bucket with no rows from a table does not mean the key is unmatched in that table.
    is_complete_sql = " AND ".join(
        f"(_dealt_{axis} OR _counts[{axis}] = 0)" for axis in axes
    )
    joined = _chain_joins(salted, required, [*on, "_lane"]).filter(is_complete_sql)
    return joined.drop("_lane", "_counts", *(f"_dealt_{axis}" for axis in axes))


def _count_rows(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Compute each key's per-table row ``_counts`` and maximum join output size (``_joined``)."""
    keys = [
        table.selectExpr(*on, f"{index} AS _table")
        for index, table in enumerate(tables)
    ]
    counts_sql = ", ".join(
        f"count_if(_table = {index})" for index in range(len(tables))
    )
    product_sql = " * ".join(
        f"greatest(_counts[{index}], 1D)" for index in range(len(tables))
    )
    return (
        reduce(DataFrame.union, keys)
        .dropna(subset=list(on))
        .groupBy(*on)
        .agg(expr(f"array({counts_sql}) AS _counts"))
        .selectExpr("*", f"{product_sql} AS _joined")
    )


def _build_salt_grids(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Compute each key's salt grid dimensions (``_axes``), splitting the largest tables first."""
    target_buckets = f"least(_joined / {ROWS_PER_LANE}, {_MAX_SALT_BUCKETS})"
    larger_product = _product_sql("filter(_counts, (m, j) -> m > n OR m = n AND j < i)")
    axes_sql = f"transform(_counts, (n, i) -> greatest(least(n, ceil({target_buckets} / {larger_product})), 1))"
    return _count_rows(tables, on).selectExpr(*on, "_counts", f"{axes_sql} AS _axes")


def _replicate_with_salt(df: DataFrame, axis: int) -> DataFrame:
    """Salt each row on ``axis`` and replicate it to every bucket (``_lane``) on the other axes."""
    stride = f"bigint({_product_sql(f'slice(_axes, 1, {axis})')})"
    length = f"_axes[{axis}]"
    replicas_sql = f"sequence(0L, bigint({_product_sql('_axes')}) DIV {length} - 1)"
    bucket_sql = (
        f"_copy % _stride + _stride * (_place + {length} * (_copy DIV _stride))"
    )
    return (
        df.selectExpr(
            "*", f"{stride} AS _stride", f"pmod(xxhash64(_row), {length}) AS _place"
        )
        .selectExpr("*", f"explode({replicas_sql}) AS _copy")
        .selectExpr("*", f"{bucket_sql} AS _lane", f"true AS _dealt_{axis}")
        .drop("_row", "_axes", "_stride", "_place", "_copy")
    )


def _product_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 1D, (product, factor) -> product * greatest(factor, 1))"


def _materialize_hot_keys(keys: DataFrame) -> DataFrame | None:
    checkpointed = checkpoint(keys)
    return None if checkpointed.isEmpty() else broadcast_if_small(checkpointed)
