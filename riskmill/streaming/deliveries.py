"""Score each branch delivery as soon as its last file arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import CANDIDATES, Candidate
from riskmill.operators.decisions import add_decisions
from riskmill.operators.master import build_master
from riskmill.plans.training import kept_or_trained
from riskmill.runtime import broadcast_if_small, resolve_output_folder, run_concurrently
from riskmill.schema import (
    CUSTOMER,
    DELIVERY,
    DELIVERY_FILES,
    DELIVERY_FILES_SCHEMA,
    SOURCES,
    SourceTables,
)
from riskmill.sources.deliveries import parse_deliveries
from riskmill.sources.exports import write_table
from riskmill.sources.tables import read_delivery_files, stream_table
from riskmill.streaming.increments import IncrementalTable, run_available_now

DECISIONS_SCHEMA = (
    "delivery_id bigint, customer_id bigint, prob double, predicted_default int, "
    "risk_category string, recommendation string"
)


def stream_delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    files_per_increment: int | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Score the applicants in every complete, valid delivery and return all decisions to date.

    Besides ``decisions``, writes each delivery's ``status``, the deliveries still ``waiting`` for
    a file, and ``validation`` and ``quarantine`` tables per micro-batch. Without ``bundle_dir``,
    the first run trains a model on the landed sources and later runs reuse it.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_delivery_scoring")
    bundle = kept_or_trained(spark, data_dir, folder, bundle_dir, candidates)
    decisions_table = IncrementalTable(
        spark, f"{folder}/decisions", StructType.fromDDL(DECISIONS_SCHEMA)
    )
    files_df = stream_table(
        spark, data_dir, DELIVERY_FILES, DELIVERY_FILES_SCHEMA, files_per_increment
    )
    updates_df = track_delivery_status(files_df)
    status_table = IncrementalTable(
        spark, f"{folder}/status", updates_df.schema, (DELIVERY,)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_table.store(batch_df, batch_id)
        # The streaming session has AQE disabled, so read the rows back with the caller's session.
        completed_df = _read_referenced_files(
            status_table.increment(batch_id).filter("just_completed"), data_dir
        )
        if completed_df is not None:
            _score_increment(bundle, decisions_table, folder, completed_df, batch_id)

    run_available_now(updates_df, folder, "update", process_batch)
    pending_df = (
        status_table.read()
        .filter("awaited != ''")
        .select(DELIVERY, "awaited", "first_received_at")
    )
    write_table(pending_df, f"{folder}/waiting")
    return decisions_table.read()


def track_delivery_status(files_df: DataFrame) -> DataFrame:
    """Stream a status row per delivery that receives a file, with pending sources in ``awaited``.

    The state holds only a reference to each source's first file, not its bytes. Later files for a
    source count as ``surplus_files``. ``just_completed`` is true in exactly one micro-batch.
    """
    names = sorted(source.name for source in SOURCES)
    first_file_exprs = (
        f"min(IF(source_name = '{name}', pointer, NULL)) AS {name}" for name in names
    )
    pending_sql = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in names)
    # In a streaming query, current_timestamp() returns the micro-batch timestamp.
    file_ref_sql = "struct(current_timestamp() AS seen, file_id, _metadata.file_name AS part) AS pointer"
    return (
        files_df.selectExpr(DELIVERY, "source_name", "received_at", file_ref_sql)
        .groupBy(DELIVERY)
        .agg(
            *map(expr, first_file_exprs),
            expr("count(*) AS sent"),
            expr("max(pointer.seen) AS now"),
            expr("min(received_at) AS first_received_at"),
        )
        .selectExpr(
            DELIVERY,
            "first_received_at",
            f"concat_ws(',', {pending_sql}) AS awaited",
            f"array_compact(array({', '.join(names)})) AS files",
            "sent - size(files) AS surplus_files",
            "awaited = '' AND array_contains(files.seen, now) AS just_completed",
        )
    )


def score_deliveries(bundle: ModelBundle, sources: SourceTables) -> DataFrame:
    """Clean, join and score deliveries, using per-delivery medians to keep them independent."""
    master_df = build_master(sources, bundle.recipe.inputs, within=[DELIVERY])
    scored_df = bundle.score_batch(master_df, by=[DELIVERY])
    return add_decisions(
        scored_df.select(DELIVERY, col(CUSTOMER).alias("customer_id"), "prob")
    )


def _read_referenced_files(status_df: DataFrame, data_dir: str) -> DataFrame | None:
    """Read the files referenced by status rows, scanning only the part files that contain them.

    This collects no more file names than the stream's own file listing already holds.
    """
    file_refs_df = status_df.selectExpr("inline(files)").select("file_id", "part")
    part_names = file_refs_df.agg(collect_set("part")).first()[0]
    if not part_names:
        return None
    part_col = col("_metadata.file_name")
    files_df = read_delivery_files(status_df.sparkSession, data_dir).filter(
        part_col.isin(part_names)
    )
    return files_df.withColumn("part", part_col).join(
        broadcast_if_small(file_refs_df), file_refs_df.columns
    )


def _score_increment(
    bundle: ModelBundle,
    decisions_table: IncrementalTable,
    folder: str,
    files_df: DataFrame,
    batch_id: int,
) -> None:
    spark = decisions_table.spark
    partition = f"increment={batch_id}"
    parsed = parse_deliveries(files_df)
    run_concurrently(
        spark,
        lambda: write_table(parsed.validation, f"{folder}/validation/{partition}"),
        lambda: write_table(parsed.findings, f"{folder}/quarantine/{partition}"),
        lambda: decisions_table.store(
            score_deliveries(bundle, parsed.sources), batch_id
        ),
    )
