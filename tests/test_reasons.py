"""Tests for the feature perturbations scored to explain a decision."""

from types import SimpleNamespace

from riskmill.models import explain
from riskmill.operators.columns import create_small_dataframe


def test_rescores_only_one_feature_already_at_baseline(spark, monkeypatch):
    variant_counts = {}

    def fake_predict(_, variants_df, name):
        variant_counts.update(variants_df.groupBy("customer_ref").count().collect())
        return variants_df.selectExpr("*", f"(a + b + c) / 8 AS {name}")

    # Synthetic applicants: all features at baseline, one lower-risk feature, all higher-risk.
    rows = [(1, 0.375, 1.0, 1.0, 1), (2, 0.25, 0.0, 1.0, 1), (3, 0.875, 2.0, 3.0, 2)]
    schema = "customer_ref long, prob double, a double, b double, c int"
    bundle = SimpleNamespace(model=None, typical={"c": 1, "b": 1.0, "a": 1.0})
    monkeypatch.setattr(explain, "predict", fake_predict)
    assert sorted(
        explain.score_reasons(
            bundle, create_small_dataframe(spark, rows, schema), 2
        ).collect()
    ) == [
        (1, 0.375, 1, "a", 1.0, 1.0, 0.0),
        (2, 0.25, 1, "b", 1.0, 1.0, 0.0),
        (3, 0.875, 1, "b", 3.0, 1.0, 0.25),
        (3, 0.875, 2, "a", 2.0, 1.0, 0.125),
    ]
    assert variant_counts == {1: 1, 2: 2, 3: 3}
