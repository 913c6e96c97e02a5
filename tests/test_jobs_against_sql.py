"""Compare every SQL-expressible job with DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskmill.plans import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    portfolio,
    portfolio_sql,
    quality,
    quality_sql,
    scorecards,
    scorecards_sql,
)
from riskmill.streaming import assembly, assembly_sql, scores, scores_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    cleaning.clean_applications: cleaning_sql.CLEAN_APPLICATIONS,
    cleaning.clean_demographics: cleaning_sql.CLEAN_DEMOGRAPHICS,
    cleaning.clean_financials: cleaning_sql.CLEAN_FINANCIALS,
    cleaning.clean_loans: cleaning_sql.CLEAN_LOANS,
    cleaning.clean_credit_history: cleaning_sql.CLEAN_CREDIT_HISTORY,
    cleaning.customer_master: cleaning_sql.CUSTOMER_MASTER,
    cleaning.feature_export: cleaning_sql.FEATURE_EXPORT,
    quality.source_profile: quality_sql.SOURCE_PROFILE,
    quality.master_null_counts: quality_sql.MASTER_NULL_COUNTS,
    quality.category_value_counts: quality_sql.CATEGORY_VALUE_COUNTS,
    quality.employment_length_counts: quality_sql.EMPLOYMENT_LENGTH_COUNTS,
    quality.employment_rule_comparison: quality_sql.EMPLOYMENT_RULE_COMPARISON,
    quality.unmapped_code_report: quality_sql.UNMAPPED_CODE_REPORT,
    quality.money_parse_audit: quality_sql.MONEY_PARSE_AUDIT,
    quality.join_coverage: quality_sql.JOIN_COVERAGE,
    quality.join_fanout_customers: quality_sql.JOIN_FANOUT_CUSTOMERS,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.scoring_matrix: features_sql.SCORING_MATRIX,
    features.balanced_class_weights: features_sql.BALANCED_CLASS_WEIGHTS,
    features.ratio_features: features_sql.RATIO_FEATURES,
    features.feature_medians: features_sql.FEATURE_MEDIANS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.single_feature_auc: features_sql.SINGLE_FEATURE_AUC,
    scorecards.lending_decisions: scorecards_sql.LENDING_DECISIONS,
    scorecards.prediction_summary: scorecards_sql.PREDICTION_SUMMARY,
    scorecards.risk_distribution: scorecards_sql.RISK_DISTRIBUTION,
    scorecards.probability_histogram: scorecards_sql.PROBABILITY_HISTOGRAM,
    scorecards.decision_preview: scorecards_sql.DECISION_PREVIEW,
    scorecards.probability_profile: scorecards_sql.PROBABILITY_PROFILE,
    scorecards.model_comparison: scorecards_sql.MODEL_COMPARISON,
    scorecards.roc_curves: scorecards_sql.ROC_CURVES,
    scorecards.confusion_matrix: scorecards_sql.CONFUSION_MATRIX,
    scorecards.risk_band_backtest: scorecards_sql.RISK_BAND_BACKTEST,
    scorecards.approval_cutoff_sweep: scorecards_sql.APPROVAL_CUTOFF_SWEEP,
    portfolio.class_balance: portfolio_sql.CLASS_BALANCE,
    portfolio.default_rate_by_segment: portfolio_sql.DEFAULT_RATE_BY_SEGMENT,
    portfolio.default_rate_comparison: portfolio_sql.DEFAULT_RATE_COMPARISON,
    portfolio.exposure_by_risk_band: portfolio_sql.EXPOSURE_BY_RISK_BAND,
    portfolio.manual_review_queue: portfolio_sql.MANUAL_REVIEW_QUEUE,
    portfolio.model_swap_matrix: portfolio_sql.MODEL_SWAP_MATRIX,
    portfolio.risk_band_migration: portfolio_sql.RISK_BAND_MIGRATION,
    portfolio.regional_risk_trend: portfolio_sql.REGIONAL_RISK_TREND,
    audits.point_in_time_inputs: audits_sql.POINT_IN_TIME_INPUTS,
    audits.fair_lending_audit: audits_sql.APPROVALS_BY_SEGMENT,
    scores.stream_decision_upsert: scores_sql.CURRENT_DECISIONS,
    scores.stream_daily_risk_counts: scores_sql.DAILY_RISK_COUNTS,
    assembly.stream_application_assembly: assembly_sql.APPLICATION_STATUS,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected jobs' SQL comparisons on one dataset concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if test.module is request.module)

    def compare(job):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
        yield {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()
