"""Tables maintained incrementally from the score log stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from riskmill.operators.decisions import DECISION_COLUMNS, add_decisions
from riskmill.operators.score_log import get_latest_scores
from riskmill.runtime import resolve_output_folder
from riskmill.schema import MODEL, SCORE_LOG, SCORE_LOG_SCHEMA
from riskmill.sources.tables import stream_table
from riskmill.streaming.increments import (
    IncrementalTable,
    upsert_aggregate,
    run_available_now,
)

_IS_LATE = "received_at > scored_at + INTERVAL 24 HOURS"
_DAY_KEY = ("score_date", MODEL, "risk_category")


def stream_decision_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Upsert the latest decision per scorecard and customer. Older events never overwrite it."""
    log_df = stream_table(
        spark, data_dir, SCORE_LOG, SCORE_LOG_SCHEMA, files_per_increment
    )
    decisions_df = add_decisions(get_latest_scores(log_df)).select(
        MODEL, *DECISION_COLUMNS, "score_id", "scored_at"
    )
    folder = resolve_output_folder(spark, output_dir, "stream_decision_upsert")
    return upsert_aggregate(decisions_df, folder, ("customer_id", MODEL))


def stream_daily_risk_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Count deduplicated scores by event date, scorecard and risk band, including late events."""
    log_df = stream_table(
        spark, data_dir, SCORE_LOG, SCORE_LOG_SCHEMA, files_per_increment
    )
    folder = resolve_output_folder(spark, output_dir, "stream_daily_risk_counts")
    events_df = _deduplicate_events(log_df)
    totals = IncrementalTable(
        spark,
        f"{folder}/table",
        _aggregate_daily_scores(events_df).schema,
        _DAY_KEY,
        F.sum,
    )
    run_available_now(
        events_df,
        folder,
        "append",
        lambda df, batch_id: totals.store(_aggregate_daily_scores(df), batch_id),
    )
    mean_prob = try_divide("prob_sum", "prob_count").alias("mean_prob")
    return totals.read().select(*_DAY_KEY, "scores", "late_scores", mean_prob)


def _deduplicate_events(log_df: DataFrame) -> DataFrame:
    """Emit each event once, in the first micro-batch that contains it. State holds only seen IDs.

    All duplicates of an event shuffle to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["score_id"].to_numpy(), return_index=True)[1]
            )

    return log_df.mapInArrow(deduplicate_batches, log_df.schema).dropDuplicates(
        ["score_id"]
    )


def _aggregate_daily_scores(events_df: DataFrame) -> DataFrame:
    return (
        add_decisions(events_df)
        .withColumn("score_date", col("scored_at").cast("date"))
        .groupBy(*_DAY_KEY)
        .agg(
            expr("count(*) AS scores"),
            expr(f"count_if({_IS_LATE}) AS late_scores"),
            expr("sum(nanvl(prob, NULL)) AS prob_sum"),
            expr("count(nanvl(prob, NULL)) AS prob_count"),
        )
    )
