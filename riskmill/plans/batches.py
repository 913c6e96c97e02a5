"""Recurring jobs: incremental loading of monthly batches, and exports from full extracts."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count_if, expr, lit, when

from riskmill.functions import risk
from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import CANDIDATES, Candidate
from riskmill.operators.columns import replace_columns, create_small_dataframe
from riskmill.operators.master import build_master
from riskmill.operators.profiling import missing_values
from riskmill.plans.training import kept_or_trained
from riskmill.runtime import (
    broadcast_if_small,
    checkpoint,
    glob_paths,
    resolve_output_folder,
    run_concurrently,
    stage,
)
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CUSTOMER,
    DELIVERY,
    EXPORTED_FEATURES,
    SOURCES,
    Source,
)
from riskmill.sources import deliveries
from riskmill.sources.exports import (
    export_decisions,
    read_csv_export,
    write_csv,
    write_json,
    write_table,
)
from riskmill.sources.files import read_whole_files
from riskmill.sources.tables import (
    LANDING,
    land,
    list_partitions,
    read_delivery_files,
    read_landed_table,
    read_sources,
)

# Write-ahead log of the store's deliveries. An entry is written before its rows land, so a restart
# can resume incomplete landings.
LEDGER = "landed_deliveries"

_LEDGER_SCHEMA = f"{DELIVERY} bigint, {BATCH} string"
_INITIAL_LANDING = "initial"
_ROW_COUNTS = (
    "application_rows",
    "demographic_rows",
    "financial_rows",
    "geographic_rows",
    "loan_rows",
    "history_rows",
)


def land_and_score_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    store_dir: str | None = None,
    files_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Load new deliveries into a store as monthly batches, score them, and summarize every batch.

    The store is initialized from the sources in ``data_dir``. ``delivery_files`` is read from
    ``files_dir``, which defaults to ``data_dir``. Each valid delivery lands exactly once, in the
    batch for the month its last file arrived. Invalid deliveries are reported in ``held_back``
    and retried on the next run. Only batches with new data are scored, overwriting their
    ``predictions`` and ``decisions``.
    """
    folder = resolve_output_folder(spark, output_dir, "land_and_score_batches")
    store = str(store_dir or f"{folder}/store")
    files = read_delivery_files(spark, files_dir or data_dir)

    def land_all() -> None:
        _initialize_store(spark, data_dir, store)
        _resume_interrupted_landing(files, store)
        _land_new_deliveries(files, store, folder)

    load_or_train = partial(
        kept_or_trained, spark, data_dir, folder, bundle_dir, candidates
    )
    bundle, _ = run_concurrently(spark, load_or_train, land_all)
    _score_updated_batches(spark, bundle, store, folder)
    return _build_summary(spark, store, folder)


def export_master(
    spark: SparkSession,
    locations: Mapping[str, str],
    master_dir: str,
    features_dir: str,
    report_dir: str | None = None,
) -> DataFrame:
    """Export the master and feature CSVs from the six extracts; return the master as read back.

    ``locations`` maps each source to a file or folder whose readable files form one extract. The
    six extracts are cleaned and joined as a single batch. Writes three reports to ``report_dir``:
    ``quarantine`` (including unreadable files), ``rows`` (counts per source) and
    ``missing_cells`` (missing values in the master).
    """
    report_folder = resolve_output_folder(spark, report_dir, "export_master")
    records = deliveries.materialize_records(
        {
            source.name: _read_location(spark, locations[source.name], source)
            for source in SOURCES
        }
    )
    sources = {
        s.name: deliveries.accepted_rows(records[s.name], s).drop(DELIVERY)
        for s in SOURCES
    }
    master = stage(build_master(sources, within=()))
    counts = (
        table.groupBy("source_name", "outcome").count() for table in records.values()
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            master.withColumnsRenamed(dict(APPLICATIONS.headers)), master_dir
        ),
        lambda: write_csv(master.select(*EXPORTED_FEATURES), features_dir),
        lambda: write_table(
            deliveries.get_findings(records), f"{report_folder}/quarantine"
        ),
        lambda: write_csv(reduce(DataFrame.union, counts), f"{report_folder}/rows"),
        lambda: write_csv(
            missing_values(master, master.columns), f"{report_folder}/missing_cells"
        ),
    )
    return read_csv_export(spark, master_dir, master.schema)


def _read_location(spark: SparkSession, location: str, source: Source) -> DataFrame:
    null_id = lit(None).cast("bigint")
    metadata = {"source_name": lit(source.name), DELIVERY: null_id, "file_id": null_id}
    return deliveries.read_records(
        read_whole_files(spark, location).withColumns(metadata), source
    )


def _initialize_store(spark: SparkSession, data_dir: str, store: str) -> None:
    if not list_partitions(spark, store, LEDGER):
        sources = read_sources(spark, data_dir)
        missing = [name for name in sources if not list_partitions(spark, store, name)]
        run_concurrently(
            spark,
            *(partial(land, sources[n], store, n, _INITIAL_LANDING) for n in missing),
        )
        land(
            create_small_dataframe(spark, [], _LEDGER_SCHEMA),
            store,
            LEDGER,
            _INITIAL_LANDING,
        )


def _resume_interrupted_landing(files: DataFrame, store: str) -> None:
    spark = files.sparkSession
    completed = set.intersection(
        *(set(list_partitions(spark, store, s.name)) for s in SOURCES)
    )
    for landing in (
        set(list_partitions(spark, store, LEDGER)) - completed - {_INITIAL_LANDING}
    ):
        entries = (
            read_landed_table(spark, store, LEDGER)
            .filter(col(LANDING) == landing)
            .drop(LANDING)
        )
        pending_files = files.join(broadcast_if_small(entries), DELIVERY, "left_semi")
        _land_rows(
            pending_files,
            deliveries.parse_deliveries(pending_files),
            entries,
            store,
            landing,
        )


def _land_new_deliveries(files: DataFrame, store: str, folder: str) -> None:
    spark = files.sparkSession
    landed_ids = broadcast_if_small(
        read_landed_table(spark, store, LEDGER).select(DELIVERY)
    )
    new_files = files.join(landed_ids, DELIVERY, "left_anti")
    parsed = deliveries.parse_deliveries(new_files)
    entries = checkpoint(
        new_files.filter(col("source_name").isin([source.name for source in SOURCES]))
        .groupBy(DELIVERY)
        .agg(
            expr(
                f"concat('score-', date_format(date(max(received_at)), 'yyyy-MM')) AS {BATCH}"
            )
        )
        .join(parsed.validation.filter("accepted"), DELIVERY, "left_semi")
    )
    write_table(parsed.validation.filter("NOT accepted"), f"{folder}/held_back")
    write_table(
        parsed.findings.join(entries, DELIVERY, "left_anti"),
        f"{folder}/held_back_findings",
    )
    if not entries.isEmpty():
        landing = f"deliveries-{len(list_partitions(spark, store, LEDGER)):06d}"
        land(entries, store, LEDGER, landing)
        _land_rows(new_files, parsed, entries, store, landing)


def _land_rows(
    files: DataFrame,
    parsed: deliveries.ParsedDeliveries,
    entries: DataFrame,
    store: str,
    landing: str,
) -> None:
    def land_source(source: Source) -> None:
        source_files = files.filter(col("source_name") == source.name)
        arrival_times = source_files.groupBy(DELIVERY).agg(
            F.max("received_at").alias("received_at")
        )
        metadata = broadcast_if_small(checkpoint(entries.join(arrival_times, DELIVERY)))
        rows = parsed.sources[source.name].join(metadata, DELIVERY).drop(DELIVERY)
        # Amounts are stored as strings. Sorting by batch enables data skipping on read.
        rows = replace_columns(rows, {name: f"string({name})" for name in source.money})
        land(rows.sortWithinPartitions(BATCH), store, source.name, landing)

    land(
        parsed.findings.join(entries, DELIVERY, "left_semi"),
        store,
        "quarantine",
        landing,
    )
    run_concurrently(
        files.sparkSession, *(partial(land_source, source) for source in SOURCES)
    )


def _score_updated_batches(
    spark: SparkSession, bundle: ModelBundle, store: str, folder: str
) -> None:
    scored = {
        path.split("/")[-2] for path in glob_paths(spark, f"{folder}/scored/*/_SUCCESS")
    }
    pending = sorted(
        set(list_partitions(spark, store, LEDGER)) - scored - {_INITIAL_LANDING}
    )
    if not pending:
        return
    entries = read_landed_table(spark, store, LEDGER).filter(col(LANDING).isin(pending))
    batches = entries.agg(collect_set(BATCH)).first()[0]
    master = build_master(read_sources(spark, store, *batches), bundle.recipe.inputs)
    scores = bundle.score_batch(master, [BATCH]).withColumnRenamed(
        CUSTOMER, "customer_id"
    )
    scores = checkpoint(scores.select(BATCH, "customer_id", "prob"))
    export_decisions(scores, folder, per=BATCH, keep_others=True)
    for landing in pending:
        write_json(
            spark, {"model_name": bundle.model_name}, f"{folder}/scored/{landing}"
        )


def _build_summary(spark: SparkSession, store: str, folder: str) -> DataFrame:
    tables = {"deliveries": read_landed_table(spark, store, LEDGER)}
    tables |= dict(zip(_ROW_COUNTS, read_sources(spark, store).values()))
    parts = [
        table.select(
            BATCH, lit(name).alias("kind"), lit(None).cast("double").alias("prob")
        )
        for name, table in tables.items()
    ]
    if glob_paths(spark, f"{folder}/predictions/{BATCH}=*"):
        schema = f"customer_id bigint, prob double, `default` int, {BATCH} string"
        predictions = read_csv_export(spark, f"{folder}/predictions", schema)
        parts.append(predictions.select(BATCH, lit("scored_rows"), "prob"))
    band_order = when(col("kind") == "scored_rows", risk.band_order(col("prob")))
    return (
        reduce(DataFrame.union, parts)
        .groupBy(BATCH)
        .agg(
            *(
                count_if(col("kind") == name).alias(name)
                for name in (*tables, "scored_rows")
            ),
            *(
                count_if(band_order == band.order).alias(band.column_name)
                for band in risk.BANDS
            ),
            avg("prob").alias("mean_prob"),
        )
    )
