"""Tests comparing approximate distinct counts and quantiles with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from riskmill.plans import cleaning_sql, features, quality
from riskmill.schema import NUMERIC_FEATURES, SOURCES
from tests import lender
from tests.support import run_sql

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_tables = lender.read_tables(data_dir)
    profile = quality.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == sum(len(source.columns) for source in SOURCES)
    for row in profile:
        column = source_tables[row.table_name][row.column_name].to_pylist()
        values = [value for value in column if value is not None and value == value]
        assert row.present_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"{cleaning_sql.WITH_MASTER} SELECT batch, {', '.join(NUMERIC_FEATURES)} FROM master"
    _, master = run_sql(sql, data_dir)
    values = {
        (batch, name): sorted(
            row[i] for row in master if row[0] == batch and row[i] is not None
        )
        for batch in {row[0] for row in master}
        for i, name in enumerate(NUMERIC_FEATURES, start=1)
    }
    report = features.approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in report) == [
        (*group_key, pct) for group_key in sorted(values) for pct in (1, 25, 50, 75, 99)
    ]
    for batch, feature, pct, count, estimate in report:
        sorted_values = values[batch, feature]
        if not sorted_values:
            assert (count, estimate) == (0, None)
            continue
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
