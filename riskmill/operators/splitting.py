"""Stratified splits and folds of exact sizes, independent of row order and partitioning.

Every row gets a pseudo-random ``draw`` by hashing its content. The cutoff at the target rank of
each class is then found with histograms, so no class is ever sorted.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from riskmill.operators.quantiles import order_statistics
from riskmill.operators.skew import find_frequent_keys, join_all
from riskmill.runtime import checkpoint, stage
from riskmill.schema import CUSTOMER, LABEL, quoted

SEED = 42
TEST_SHARE = Fraction(1, 5)

DRAW = "draw"
SPLIT = "side"
TRAIN_SPLIT = "train"
TEST_SPLIT = "test"

_DUPLICATES_PER_CHUNK = 10_000


def with_draws(
    df: DataFrame, keep: Sequence[str] | None = None, seed: int = SEED
) -> DataFrame:
    """Materialize the rows and add ``draw``, a 64-bit hash of all columns.

    Duplicates are counted and then numbered, so each gets a different hash. Pass ``keep`` to
    retain only the columns needed downstream.
    """
    columns, output_columns = (
        list(map(quoted, names)) for names in (df.columns, keep or df.columns)
    )
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in columns)
    row_counts = stage(
        df.groupBy(*columns)
        .agg(expr("count(*) AS _copies"))
        .selectExpr(
            *output_columns, "_copies", f"xxhash64({seed}, {hash_inputs}) AS _content"
        )
    )
    chunk_starts_sql = f"sequence(1, _copies, {_DUPLICATES_PER_CHUNK})"
    chunks = row_counts.selectExpr("*", f"explode({chunk_starts_sql}) AS _first")
    if not row_counts.filter(f"_copies > {_DUPLICATES_PER_CHUNK}").isEmpty():
        # Repartition so that a heavily duplicated row is not exploded in a single task.
        chunks = checkpoint(chunks.repartition("_content", "_first"))
    duplicate_ids_sql = (
        f"sequence(_first, least(_first + {_DUPLICATES_PER_CHUNK - 1}, _copies))"
    )
    exploded = chunks.selectExpr("*", f"explode({duplicate_ids_sql}) AS _copy")
    return exploded.selectExpr(*output_columns, f"xxhash64(_content, _copy) AS {DRAW}")


def held_out_sizes(
    sizes: Mapping[int, int], test_fraction: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Allocate ``test_fraction`` of all rows, rounded up, across classes by largest remainder."""
    total = sum(sizes.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {
        label: divmod(test_size * size, total or 1) for label, size in sizes.items()
    }
    unallocated = test_size - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :unallocated
    ]
    return {
        label: quotient + (label in rounded_up)
        for label, (quotient, _) in quotas.items()
    }


def class_sizes(labeled: DataFrame) -> dict[int, int]:
    """Count the rows with label 0 and with label 1."""
    counts = labeled.selectExpr(
        f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    return dict(enumerate(counts))


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return sample weights that give each non-empty class the same total weight."""
    non_empty = {label: size for label, size in sizes.items() if size}
    total = sum(non_empty.values())
    return {label: total / (len(non_empty) * size) for label, size in non_empty.items()}


def assign_stratified_split(
    df: DataFrame, test_fraction: Fraction = TEST_SHARE
) -> DataFrame:
    """Add ``side`` to materialized, labeled rows; each class's lowest draws form the test set."""
    test_sizes = held_out_sizes(class_sizes(df), test_fraction)
    position_sql = f"IF({LABEL} = 1, {test_sizes[1]}, {test_sizes[0]})"
    is_test = lit(False)
    for cutoff in order_statistics(
        df, [DRAW], {"last": position_sql}, [LABEL]
    ).collect():
        is_test |= (col(LABEL) == cutoff[LABEL]) & (col(DRAW) <= cutoff["last"])
    return df.withColumn(SPLIT, when(is_test, TEST_SPLIT).otherwise(TRAIN_SPLIT))


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Uniformly sample ``size`` rows using ``draw``, or return all rows if there are fewer."""
    # The train/test split is based on the draw, so rehash it to sample independently of the split.
    rehashed = xxhash64(DRAW)
    cutoff = order_statistics(
        df.select(rehashed.alias(DRAW)), [DRAW], {"last": str(size)}
    ).first()
    return df if cutoff is None else df.filter(rehashed <= cutoff["last"])


def assign_folds(labeled: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold`` to materialized, labeled rows, keeping each customer in one fold.

    Customers are stratified by default status; within a stratum, fold sizes differ by at most one.
    """
    customers = checkpoint(
        labeled.groupBy(CUSTOMER)
        .agg(F.max(LABEL).alias("stratum"))
        .withColumn(DRAW, xxhash64(lit(seed), CUSTOMER))
    )
    fold_ends = {
        f"end_{fold}": f"({fold} * n + {num_folds - 1}) DIV {num_folds}"
        for fold in range(1, num_folds)
    }
    fold = lit(1)
    for cutoffs in order_statistics(
        customers, [DRAW], fold_ends, ["stratum"]
    ).collect():
        for end in fold_ends:
            above_cutoff = (col("stratum") == cutoffs["stratum"]) & (
                col(DRAW) > cutoffs[end]
            )
            fold += above_cutoff.cast("int")
    tables = [labeled, customers.select(CUSTOMER, fold.alias("fold"))]
    return join_all(tables, [], [CUSTOMER], find_frequent_keys(labeled, [CUSTOMER]))
