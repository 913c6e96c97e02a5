"""Command-line interface to list jobs, land or export extracts, and run a job."""

import argparse
import inspect
from collections.abc import Sequence

from riskmill.plans import (
    audits,
    batches,
    cleaning,
    database,
    features,
    full_run,
    ingest,
    portfolio,
    quality,
    scorecards,
    scoring,
    training,
)
from riskmill.schema import SOURCES
from riskmill.session import build_session
from riskmill.sources.exports import write_table
from riskmill.streaming import assembly, deliveries, scores

JOBS = {
    job.__name__: job
    for job in (
        cleaning.clean_applications,
        cleaning.clean_demographics,
        cleaning.clean_financials,
        cleaning.clean_loans,
        cleaning.clean_credit_history,
        cleaning.customer_master,
        cleaning.feature_export,
        ingest.ingest_application_csv,
        ingest.ingest_demographics_csv,
        ingest.ingest_financial_jsonl,
        ingest.ingest_geographic_xml,
        ingest.ingest_loan_workbooks,
        ingest.ingest_credit_history_parquet,
        ingest.delivery_validation,
        ingest.customer_master_from_files,
        ingest.delivery_findings,
        database.load_loan_table,
        database.load_application_table,
        quality.source_profile,
        quality.approx_distinct_profile,
        quality.master_null_counts,
        quality.category_value_counts,
        quality.employment_length_counts,
        quality.employment_rule_comparison,
        quality.unmapped_code_report,
        quality.money_parse_audit,
        quality.join_coverage,
        quality.join_fanout_customers,
        features.category_vocabulary,
        features.training_matrix,
        features.scoring_matrix,
        features.stratified_split,
        features.standard_scaling,
        features.balanced_class_weights,
        features.ratio_features,
        features.feature_medians,
        features.approx_feature_quantiles,
        features.feature_drift,
        features.single_feature_auc,
        features.feature_screening,
        scorecards.lending_decisions,
        scorecards.prediction_summary,
        scorecards.risk_distribution,
        scorecards.probability_histogram,
        scorecards.decision_preview,
        scorecards.probability_profile,
        scorecards.model_comparison,
        scorecards.roc_curves,
        scorecards.confusion_matrix,
        scorecards.risk_band_backtest,
        scorecards.approval_cutoff_sweep,
        scorecards.probability_calibration,
        scorecards.approx_roc_auc,
        portfolio.class_balance,
        portfolio.default_rate_by_segment,
        portfolio.default_rate_comparison,
        portfolio.exposure_by_risk_band,
        portfolio.manual_review_queue,
        portfolio.model_swap_matrix,
        portfolio.risk_band_migration,
        portfolio.regional_risk_trend,
        audits.point_in_time_inputs,
        audits.fair_lending_audit,
        audits.portfolio_stress_test,
        scores.stream_decision_upsert,
        scores.stream_daily_risk_counts,
        assembly.stream_application_assembly,
        training.train_logistic_regression,
        training.train_random_forest,
        training.train_gradient_boosting,
        training.train_column_sampled_boosting,
        training.boosting_loss_curve,
        training.train_and_select,
        training.top_feature_importances,
        training.cross_validated_comparison,
        scoring.score_and_decide,
        scoring.score_from_saved_bundle,
        scoring.score_labeled_portfolio,
        scoring.decision_reasons,
        scoring.train_with_chosen_features,
        batches.land_and_score_batches,
        full_run.train_score_report_run,
        deliveries.stream_delivery_scoring,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the jobs").set_defaults(
        command=_list
    )

    land = subparsers.add_parser(
        "land", help="turn folders of source files into the landed tables"
    )
    land.add_argument("extracts", nargs="+", type=_extract, metavar="BATCH=FOLDER")
    land.add_argument("--data", required=True, help="the folder for the landed tables")
    land.set_defaults(command=_land)

    export = subparsers.add_parser(
        "export", help="turn source files into master and feature CSVs"
    )
    for source in SOURCES:
        export.add_argument(
            f"--{source.name}", required=True, help=f"{source.file_format} files"
        )
    export.add_argument(
        "--output", required=True, help="the folder for the CSVs and the report"
    )
    export.set_defaults(command=_export)

    run = subparsers.add_parser(
        "run", help="run a job, and store its result in OUTPUT/result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the landed tables")
    run.add_argument(
        "--output", required=True, help="the folder for all that the job writes"
    )
    run.add_argument(
        "--bundle", help="score with this stored model instead of training one"
    )
    run.set_defaults(command=_run)
    return parser


def _extract(text: str) -> tuple[str, str]:
    batch, _, folder = text.partition("=")
    if not (batch and folder):
        raise argparse.ArgumentTypeError(f"expected BATCH=FOLDER, not {text!r}")
    return batch, folder


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _land(options: argparse.Namespace) -> None:
    ingest.land_extracts(build_session(), dict(options.extracts), options.data).show(
        truncate=False
    )


def _export(options: argparse.Namespace) -> None:
    source_paths = {source.name: getattr(options, source.name) for source in SOURCES}
    output_dirs = (
        f"{options.output}/{name}" for name in ("master", "features", "report")
    )
    batches.export_master(build_session(), source_paths, *output_dirs)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    if options.bundle and "bundle_dir" not in parameters:
        raise SystemExit(f"{options.job} does not use a stored model")
    dir_args = {"output_dir": options.output, "bundle_dir": options.bundle}
    job_kwargs = {name: path for name, path in dir_args.items() if name in parameters}
    result_df = job(build_session(), options.data, **job_kwargs)
    write_table(result_df, f"{options.output}/result").show(truncate=40)
