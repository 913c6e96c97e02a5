"""Tests for applicant scoring, score explanations and the end-to-end pipeline."""

from itertools import groupby, pairwise
from statistics import correlation, fmean

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from riskmill.models.fitting import predict
from riskmill.plans import features, features_sql, full_run, scoring
from riskmill.schema import SOURCES
from tests import lender
from tests.models import SMALL_CANDIDATES, SMALL_FOREST
from tests.support import assert_same_rows, read_csv_parts, run_sql


@pytest.fixture(scope="module")
def scored_matrix(spark, sample_dir, trained):
    return predict(
        trained[0].bundle.model, features.scoring_matrix(spark, sample_dir)
    ).collect()


def test_decisions_match_model_predictions(
    spark, sample_dir, bundle_dir, scored_matrix, tmp_path
):
    decisions = scoring.score_and_decide(
        spark, sample_dir, tmp_path, bundle_dir
    ).collect()
    expected = [(row.customer_ref, row.prob) for row in scored_matrix]
    assert_same_rows((row[:2] for row in decisions), expected)
    assert (
        correlation(*zip(*((row.prob, row.credit_score) for row in scored_matrix))) < 0
    )
    for export in ("predictions", "decisions"):
        exported_rows = [
            (int(r["customer_id"]), float(r["prob"]))
            for r in read_csv_parts(tmp_path / export)
        ]
        assert exported_rows == sorted(exported_rows, key=lambda row: row[0])
        assert_same_rows(exported_rows, expected)


def test_all_null_feature_is_imputed_with_training_median(spark, bundle_dir, tmp_path):
    tables = {
        "application_metadata": [{"customer_ref": 1, "batch": "score"}],
        "demographics": [
            {"cust_id": 1, "batch": "score", "age": 30, "education": "never seen"}
        ],
    }
    data_dir = lender.write_tables(tmp_path, tables)
    (decision,) = scoring.score_and_decide(
        spark, data_dir, bundle_dir=bundle_dir
    ).collect()
    (bundle_row,) = scoring.score_from_saved_bundle(
        spark, data_dir, bundle_dir=bundle_dir
    ).collect()
    assert bundle_row[:4] == (1, 21, 1, decision.prob)


def test_scoring_error_names_missing_feature_column(
    spark, tiny_dir, bundle_dir, tmp_path
):
    tables = lender.read_tables(tiny_dir)
    tables["loan_details"] = tables["loan_details"].drop_columns("loan_term")
    for job in (scoring.score_and_decide, scoring.score_from_saved_bundle):
        with pytest.raises(ValueError, match="loan_term"):
            job(spark, lender.write_tables(tmp_path, tables), bundle_dir=bundle_dir)


def test_bundle_scores_do_not_depend_on_other_applicants(
    spark, sample_dir, bundle_dir, tmp_path
):
    tables = lender.read_tables(sample_dir)
    all_scores = scoring.score_from_saved_bundle(
        spark, sample_dir, bundle_dir=bundle_dir
    ).collect()
    imputed_ids = {row.customer_id for row in all_scores if row.filled_features}
    for source in SOURCES:
        tables[source.name] = tables[source.name].filter(
            pc.field(source.key).isin(imputed_ids)
        )
    subset_scores_df = scoring.score_from_saved_bundle(
        spark, lender.write_tables(tmp_path, tables), None, bundle_dir
    )
    assert imputed_ids and any(row.unseen_categories for row in all_scores)
    assert sorted(subset_scores_df.collect()) == sorted(
        row for row in all_scores if row.customer_id in imputed_ids
    )


def test_portfolio_band_totals_match_labeled_rows(spark, awkward_dir, tmp_path):
    bands = scoring.score_labeled_portfolio(
        spark, awkward_dir, tmp_path, None, [SMALL_FOREST]
    ).collect()
    scores = pq.read_table(tmp_path / "scores").to_pylist()
    _, matrix = run_sql(features_sql.TRAINING_MATRIX, awkward_dir)
    assert_same_rows(
        ((s["customer_ref"], s["defaulted"]) for s in scores),
        (row[:2] for row in matrix),
    )
    for band, (low, high) in zip(
        sorted(bands), pairwise([0, 0.3, 0.5, 0.7, 2]), strict=True
    ):
        band_scores = [score for score in scores if low <= score["prob"] < high]
        predicted = sum(score["prob"] > 0.5 for score in band_scores)
        actual = sum(score["defaulted"] for score in band_scores)
        assert band[2:] == pytest.approx(
            (len(band_scores), 100 * len(band_scores) / len(scores), predicted, actual)
        )
    row_counts = {
        name: len(read_csv_parts(tmp_path / "report" / name))
        for name in ("metrics", "top_features", "bands")
    }
    assert row_counts == {"metrics": 1, "top_features": 15, "bands": 4}


def test_reasons_rank_features_by_score_increase_over_baseline(
    spark, sample_dir, trained, bundle_dir, scored_matrix
):
    bundle = trained[0].bundle
    reasons = sorted(
        scoring.decision_reasons(spark, sample_dir, bundle_dir=bundle_dir).collect()
    )
    max_risk_rows = {
        row.customer_ref: row for row in sorted(scored_matrix, key=lambda row: row.prob)
    }
    flagged = {
        customer: row.prob for customer, row in max_risk_rows.items() if row.prob >= 0.3
    }
    assert flagged and {row.customer_id: row.prob for row in reasons} == pytest.approx(
        flagged
    )
    by_customer = {
        customer: list(rows) for customer, rows in groupby(reasons, lambda row: row[0])
    }
    for customer in list(by_customer)[:8]:
        row, customer_reasons = max_risk_rows[customer], by_customer[customer]
        prob_deltas = {}
        for feature, baseline in bundle.typical.items():
            vector = [
                baseline if name == feature else row[name]
                for name in bundle.recipe.features
            ]
            _, prob = bundle.model.stages[-1].predictProbability(Vectors.dense(vector))
            prob_deltas[feature] = row.prob - prob
        ranked_features = sorted(
            (name for name in prob_deltas if prob_deltas[name] > 0),
            key=lambda n: (-prob_deltas[n], n),
        )
        assert [reason.feature for reason in customer_reasons] == ranked_features[:4]
        assert [reason.prob_increase for reason in customer_reasons] == pytest.approx(
            [prob_deltas[n] for n in ranked_features[:4]]
        )


def test_interrupted_pipeline_recovers_on_rerun(spark, tiny_dir, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "_reports", interrupt)
        full_run.train_score_report_run(spark, tiny_dir, tmp_path, SMALL_CANDIDATES)
    assert not (tmp_path / "summary").exists()
    (summary,) = full_run.train_score_report_run(
        spark, tiny_dir, tmp_path, SMALL_CANDIDATES
    ).collect()

    for export in ("master", "features"):
        assert (
            len(read_csv_parts(tmp_path / export / "batch=train"))
            == summary.master_rows
        )
        assert (
            len(read_csv_parts(tmp_path / export / "batch=score"))
            == summary.scored_rows
        )
    _, labeled_rows = run_sql(features_sql.TRAINING_MATRIX, tiny_dir)
    assert summary.train_rows + summary.test_rows == len(labeled_rows)
    assert summary.scored_rows == len(run_sql(features_sql.SCORING_MATRIX, tiny_dir)[1])
    decisions = read_csv_parts(tmp_path / "decisions")
    assert (
        len(decisions)
        == len(read_csv_parts(tmp_path / "predictions"))
        == summary.scored_rows
    )
    assert summary.mean_prob == pytest.approx(
        fmean(float(row["prob"]) for row in decisions)
    )
    assert summary.predicted_defaults == sum(int(row["default"]) for row in decisions)
    (best,) = (
        row for row in read_csv_parts(tmp_path / "metrics") if row["is_best"] == "true"
    )
    assert (summary.best_model, summary.roc_auc) == (
        best["model_name"],
        float(best["roc_auc"]),
    )

    reports = {
        folder.name: read_csv_parts(folder)
        for folder in (tmp_path / "reports").iterdir()
    }
    assert tuple(int(row["customers"]) for row in reports["bands"]) == summary[-4:]
    totals = {"histogram": summary.scored_rows, "confusion_matrix": summary.test_rows}
    for name, total in totals.items():
        assert sum(int(row["customers"]) for row in reports[name]) == total
    assert (
        tuple(int(row["row_count"]) for row in reports["default_rates"]) == summary[1:4]
    )
    assert len(reports) == 11 and all(reports.values())


def test_pipeline_trains_and_reports_with_empty_scoring_batch(
    spark, tiny_dir, tmp_path
):
    tables = lender.read_tables(tiny_dir)
    tables["demographics"] = tables["demographics"].filter(pc.field("batch") == "train")
    data_dir = lender.write_tables(tmp_path, tables)
    (summary,) = full_run.train_score_report_run(
        spark, data_dir, None, [SMALL_FOREST]
    ).collect()
    assert summary.train_rows > 0
    assert (summary.scored_rows, summary.mean_prob, summary.low_risk) == (0, None, 0)
