"""Tests for feature screening, training on selected features, and stress testing."""

import math
from collections import Counter, defaultdict
from statistics import correlation, fmean, median

import pytest
from pyspark.ml.linalg import Vectors

from riskmill.functions.risk import BANDS
from riskmill.models.bundle import ModelBundle
from riskmill.models.candidates import LOGISTIC_REGRESSION
from riskmill.models.recipe import FeatureSpec
from riskmill.operators.scaling import AFFORDABILITY_RATIOS
from riskmill.operators.screening import most_correlated_columns, information_values
from riskmill.plans import audits, features, scoring
from riskmill.plans.cleaning_sql import WITH_MASTER
from tests import lender
from tests.models import SMALL_FOREST
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_csv_parts,
    run_sql,
    settings,
)

RATIOS_SQL = ", ".join(
    f"{a} / nullif({b}, 0) AS {n}" for n, (a, b) in AFFORDABILITY_RATIOS.items()
)


def read_labeled_columns(data_dir):
    """Return the types and values of the labeled master's columns, including derived ratios."""
    types, rows = run_sql(
        f"{WITH_MASTER} SELECT *, {RATIOS_SQL} FROM labeled", data_dir
    )
    return dict(types), {
        name: [row[i] for row in rows] for i, (name, _) in enumerate(types)
    }


def assign_bins(values, dtype):
    if dtype == "string":
        counts = Counter(values)
        return [
            v if v is None or 100 * counts[v] >= len(values) else ("rare",)
            for v in values
        ]
    sorted_values = sorted(value for value in values if value is not None)
    bin_edges = [
        sorted_values[math.ceil(k * len(sorted_values) / 10) - 1]
        for k in range(1, 10)
        if sorted_values
    ]
    return [
        None if value is None else sum(edge < value for edge in bin_edges)
        for value in values
    ]


def absolute_correlation(x_values, y_values):
    pairs = [pair for pair in zip(x_values, y_values) if None not in pair]
    has_variance = pairs and all(len(set(column)) > 1 for column in zip(*pairs))
    return abs(correlation(*zip(*pairs))) if has_variance else None


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_screening_matches_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    types, columns = read_labeled_columns(data_dir)
    report = features.feature_screening(spark, data_dir).collect()
    assert len({row.feature for row in report}) == len(report) == 59
    numeric_features = [row.feature for row in report if types[row.feature] != "string"]
    for row in report:
        bins = assign_bins(columns[row.feature], types[row.feature])
        counts, distinct_bins = Counter(zip(bins, columns["defaulted"])), set(bins)
        good, bad = (
            [counts[bin_id, label] + 0.5 for bin_id in distinct_bins]
            for label in (0, 1)
        )
        proportions = [(g / sum(good), b / sum(bad)) for g, b in zip(good, bad)]
        information_value = sum((g - b) * math.log(g / b) for g, b in proportions)
        assert row[1:3] == pytest.approx((len(distinct_bins), information_value))
        other_features = [
            name
            for name in numeric_features
            if row.feature in numeric_features and name != row.feature
        ]
        correlations = {
            name: absolute_correlation(columns[row.feature], columns[name])
            for name in other_features
        }
        max_corr = max(
            (value for value in correlations.values() if value is not None),
            default=None,
        )
        assert (
            row.max_correlation,
            correlations.get(row.closest_feature),
        ) == pytest.approx((max_corr, max_corr))


def test_numeric_binning_avoids_per_value_explode_and_join(spark):
    df = spark.range(200).selectExpr(
        "int(id % 2) AS defaulted",
        "IF(id < 100, id / 2, NULL) AS gaps",
        "double(NULL) AS absent",
        "7 AS constant",
        "'x' AS text",
    )
    report_df = information_values(df, ["gaps", "absent", "constant"], ["text"])
    assert physical_plan(report_df).count(
        "Generate"
    ) == 1 and "Join" not in physical_plan(report_df)
    expected = [
        ("gaps", 11, 0.0),
        ("absent", 1, 0.0),
        ("constant", 1, 0.0),
        ("text", 1, 0.0),
    ]
    assert_same_rows(report_df.collect(), expected)


def test_correlation_handles_column_that_varies_only_across_arrow_batches(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        "id", "id DIV 30 AS late", "1 AS constant"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        actual = most_correlated_columns(df, df.columns).collect()
    expected = correlation(range(40), [n // 30 for n in range(40)])
    assert_same_rows(actual, [("id", expected, "late"), ("late", expected, "id")])


def test_best_linear_model_with_ratios_is_saved_and_reloaded_for_scoring(
    spark, sample_dir, tmp_path
):
    candidates = [
        SMALL_FOREST.with_settings(numTrees=1, maxDepth=1),
        LOGISTIC_REGRESSION,
    ]
    report_df = scoring.train_with_chosen_features(
        spark, sample_dir, tmp_path, candidates=candidates
    )
    forest, linear = sorted(report_df.collect(), key=lambda row: row.is_best)
    assert (
        linear.model_name == "Logistic Regression"
        and linear.is_best
        and not forest.is_best
    )
    assert linear.roc_auc > 0.7 and linear.feature_count == forest.feature_count == 32

    bundle = ModelBundle.load(spark, f"{tmp_path}/bundle")
    _, columns = read_labeled_columns(sample_dir)
    for name in AFFORDABILITY_RATIOS:
        non_null_values = (value for value in columns[name] if value is not None)
        assert bundle.recipe.medians[name] == pytest.approx(median(non_null_values))
    weights = zip(bundle.recipe.features, bundle.model.stages[-1].coefficients)
    standardized = {
        name: abs(weight) * bundle.scaler.scales[name] for name, weight in weights
    }
    ranked_features = [
        row["feature"] for row in read_csv_parts(tmp_path / "importances")
    ]
    assert ranked_features == sorted(standardized, key=standardized.get, reverse=True)
    assert linear.top_feature == ranked_features[0]

    decisions = read_csv_parts(tmp_path / "decisions")
    rescored_df = scoring.score_from_saved_bundle(
        spark, sample_dir, bundle_dir=f"{tmp_path}/bundle"
    )
    rescored_pairs = {(str(row.customer_id), row.prob) for row in rescored_df.collect()}
    assert len(decisions) == rescored_df.count()
    assert (
        fmean(
            (row["customer_id"], float(row["prob"])) in rescored_pairs
            for row in decisions
        )
        > 0.5
    )


def test_invalid_features_raise_errors_naming_the_column(spark, tmp_path):
    for name in ("defaulted", "customer_ref"):
        with pytest.raises(ValueError, match=name):
            FeatureSpec(["age", name])
        with pytest.raises(ValueError, match=name):
            FeatureSpec(["leak"], {"leak": (name, "age")})
    tables = {
        "application_metadata": [
            {"customer_ref": n, "defaulted": n % 2} for n in range(20)
        ],
        "demographics": [{"cust_id": n, "age": n} for n in range(20)],
    }
    data_dir = lender.write_tables(tmp_path, tables)
    for name in ("shoe_size", "debt_burden", "education"):
        feature_spec = FeatureSpec(["age", name])
        with pytest.raises(ValueError, match=name):
            scoring.train_with_chosen_features(spark, data_dir, features=feature_spec)


def test_stress_scenarios_match_rescoring_row_by_row(
    spark, sample_dir, trained, bundle_dir
):
    bundle = trained[0].bundle
    transition_totals = defaultdict(lambda: [0, 0.0, 0.0])

    def score(row):
        vector = Vectors.dense([row[name] for name in bundle.recipe.features])
        prob = float(bundle.model.stages[-1].predictProbability(vector)[1])
        return prob, [band.category for band in BANDS if prob >= band.floor][-1]

    for row in (
        row.asDict() for row in features.scoring_matrix(spark, sample_dir).collect()
    ):
        income_shock = {
            name: row[name] * 0.8 for name in ("annual_income", "monthly_income")
        }
        income_shock |= {
            name: row[name] / 0.8 for name in row if name.endswith("to_income_ratio")
        }
        income_loss = row["monthly_income"] * 0.2
        income_shock["monthly_free_cash_flow"] = (
            row["monthly_free_cash_flow"] - income_loss
        )
        score_shock, (_, base_band) = {"credit_score": row["credit_score"] - 50}, score(
            row
        )
        scenarios = {"base": {}, "income_down": income_shock, "score_down": score_shock}
        for name, overrides in (
            *scenarios.items(),
            ("both", income_shock | score_shock),
        ):
            prob, new_band = score(row | overrides)
            for index, amount in enumerate(
                [1, row["loan_amount"], prob * row["loan_amount"]]
            ):
                transition_totals[name, base_band, new_band][index] += amount
    report = audits.portfolio_stress_test(
        spark, sample_dir, bundle_dir=bundle_dir
    ).collect()
    assert len({row[:3] for row in report}) == 64 and any(
        old != new for _, old, new in transition_totals
    )
    assert_same_rows(
        report, ((*row[:3], *transition_totals[row[:3]]) for row in report)
    )
