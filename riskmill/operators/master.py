"""The customer master: the six sources, cleaned and joined into one wide table."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskmill.functions.money import STRICT
from riskmill.operators import cleaning
from riskmill.operators.columns import existing_columns, trim_headers
from riskmill.operators.skew import find_hot_keys, join_all
from riskmill.runtime import run_concurrently
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CUSTOMER,
    DEMOGRAPHICS,
    LABEL,
    LANDING_COLUMNS,
    SOURCES,
    Source,
    SourceTables,
    quoted,
)

# Required sources are inner-joined; optional sources are left-joined.
REQUIRED_SOURCES = SOURCES[:2]
OPTIONAL_SOURCES = SOURCES[2:]


def is_labeled() -> Column:
    """Return a predicate matching rows whose label is 0 or 1."""
    return col(LABEL).isin(0, 1)


def build_master(
    sources: SourceTables,
    columns: Sequence[str] | None = None,
    within: Sequence[str] = (BATCH,),
    fill_medians: bool = True,
) -> DataFrame:
    """Clean the raw ``sources`` and join them on customer ID and the ``within`` columns.

    Applications without demographics are dropped; the four other sources are optional. A customer
    with several rows in a source gets a row for every combination. Source rows with unparseable
    amounts are treated as absent, and a missing revolving balance defaults to 0.

    Passing ``columns`` skips median imputation for all others; those not found in any source are
    omitted. With ``fill_medians`` disabled, no row depends on another customer's data.
    """
    join_keys = [CUSTOMER, *within]
    raw_dfs = [
        _select_needed_columns(sources[source.name], source, join_keys, columns)
        for source in SOURCES
    ]
    applications, demographics, financials, geography, loans, history = raw_dfs
    fill_by = within if fill_medians else None
    # Raw keys are cheap to count, and cleaning never adds rows, so no hot key is missed.
    hot_keys, *cleaned = run_concurrently(
        applications.sparkSession,
        partial(find_hot_keys, raw_dfs, join_keys),
        partial(cleaning.clean_applications, applications),
        partial(cleaning.clean_demographics, demographics, fill_by),
        lambda: cleaning.clean_financials(financials).accepted,
        partial(cleaning.tidy, geography),
        lambda: cleaning.clean_loans(loans).accepted,
        partial(cleaning.clean_credit_history, history, fill_by),
    )
    num_required = len(REQUIRED_SOURCES)
    master = join_all(
        cleaned[:num_required], cleaned[num_required:], join_keys, hot_keys
    )
    master = master.fillna(0.0, existing_columns(master, ["revolving_balance"]))
    output_cols = dict.fromkeys([*within, CUSTOMER, *(columns or master.columns)])
    return master.selectExpr(*map(quoted, existing_columns(master, output_cols)))


def rows_per_customer(sources: SourceTables) -> DataFrame:
    """Count each source's rows per batch and customer, including null customer IDs.

    Returns one count per source name, the applications' ``defaults`` and ``non_defaults``, and
    ``fanout``: the number of master rows produced per application. These counts give the size of
    the master with one shuffle of a few columns and no join.
    """
    tagged_dfs = []
    for index, source in enumerate(SOURCES):
        df = trim_headers(sources[source.name]).withColumnRenamed(source.key, CUSTOMER)
        label = LABEL if source is APPLICATIONS and LABEL in df.columns else "int(NULL)"
        tagged_dfs.append(
            df.selectExpr(BATCH, CUSTOMER, f"{index} AS source", f"{label} AS label")
        )
    counts = [
        f"count_if(source = {index}) AS {src.name}" for index, src in enumerate(SOURCES)
    ]
    counts += ["count_if(label = 1) AS defaults", "count_if(label = 0) AS non_defaults"]
    factors = [
        DEMOGRAPHICS.name,
        *(f"greatest({source.name}, 1)" for source in OPTIONAL_SOURCES),
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(CUSTOMER, BATCH)
        .agg(*map(expr, counts))
        .selectExpr("*", f"IF({CUSTOMER} IS NULL, 0, {' * '.join(factors)}) AS fanout")
    )


def count_master_labels(sources: SourceTables) -> DataFrame:
    """Return one row of ``master_rows``, ``defaults`` and ``non_defaults`` without joining."""
    validated = {
        source.name: cleaning.parse_money_columns(
            trim_headers(sources[source.name]), source.money, STRICT
        ).accepted
        for source in SOURCES
        if source.money
    }
    return rows_per_customer({**sources, **validated}).selectExpr(
        f"zeroifnull(sum({APPLICATIONS.name} * fanout)) AS master_rows",
        "zeroifnull(sum(defaults * fanout)) AS defaults",
        "zeroifnull(sum(non_defaults * fanout)) AS non_defaults",
    )


def _select_needed_columns(
    df: DataFrame,
    source: Source,
    join_keys: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    df = trim_headers(df).withColumnRenamed(source.key, CUSTOMER)
    if columns is None:
        return df.drop(*(name for name in LANDING_COLUMNS if name not in join_keys))
    # Keep money columns even if not requested, because they determine whether a row is accepted.
    required_cols = {*join_keys, *columns, *source.money}
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name in required_cols)
    )
