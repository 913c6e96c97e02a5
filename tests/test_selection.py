"""Tests for scoring the holdout set with all candidate models. All data is synthetic."""

import pytest
from pyspark.sql.functions import expr, lit

from riskmill.models import flat, selection
from riskmill.models.candidates import LOGISTIC_REGRESSION
from riskmill.models.fitting import BLOCKS_SETTING, prepare_examples, predict
from riskmill.schema import CUSTOMER, LABEL, MODEL
from tests.models import SMALL_CANDIDATES
from tests.support import assert_same_rows, settings
from tests.test_ensembles import FEATURES, create_applicants_df


@pytest.mark.parametrize("least_nodes", [1, 8000], ids=["arrays", "mllib"])
def test_holdout_set_is_computed_once_for_all_candidates(
    spark, monkeypatch, least_nodes
):
    df = create_applicants_df(spark, 300).withColumn(
        CUSTOMER, expr("nullif(draw % 100, 0)")
    )
    candidates = (LOGISTIC_REGRESSION, *SMALL_CANDIDATES)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(flat, "_NODES_WORTH_ARRAYS", least_nodes)
    with settings(spark, {BLOCKS_SETTING: 1}):
        holdout_df = df.mapInArrow(count_rows, df.schema)
        results = selection._fit_and_score_candidates(
            candidates, prepare_examples(df, FEATURES), holdout_df
        )
    for candidate, (model, scores_df) in zip(candidates, results, strict=True):
        expected_df = predict(model, df).select(
            lit(candidate.name), CUSTOMER, LABEL, "prob"
        )
        assert scores_df.columns == [MODEL, CUSTOMER, LABEL, "prob"]
        assert_same_rows(scores_df.collect(), expected_df.collect())
    assert rows_read.value == 300
