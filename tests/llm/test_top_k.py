"""Test top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from riskmill.llm import jobs, jobs_sql
from riskmill.llm.top_k import VerticalIndex, top_k_inner_products
from riskmill.operators.columns import create_small_dataframe
from tests.llm.corpus import store
from tests.support import assert_matches_sql, assert_same_rows, physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k, exclude_own_key=True):
    scores_by_query = {}
    for query_id, query in queries:
        for key, vector in candidates:
            if not (exclude_own_key and key == query_id):
                scores = scores_by_query.setdefault(query_id, {})
                scores[key] = max(
                    scores.get(key, -math.inf), sum(map(int.__mul__, query, vector))
                )
    return [
        (query_id, rank, key, scores[key])
        for query_id, scores in scores_by_query.items()
        for rank, key in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:k], start=1
        )
    ]


def run_top_k_search(spark, queries, candidates, k, **options):
    dfs = (
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
        for rows in (queries, candidates)
    )
    dfs_with_name_collisions = (
        df.selectExpr("*", "1 AS id", "2 AS v", "3 AS score") for df in dfs
    )
    return top_k_inner_products(*dfs_with_name_collisions, k, **options)


@pytest.mark.parametrize(
    "reach, width", [(1, 5), (200, 67), (2**28, 9)], ids=["ties", "usual", "huge"]
)
def test_tiled_search_matches_brute_force(spark, reach, width):
    rng = random.Random(width)
    rows = [
        (key, [rng.randint(-reach, reach) for _ in range(width)]) for key in range(600)
    ]
    rows += [(key, rows[0][1]) for key in range(600, 900)]
    result_df = run_top_k_search(
        spark, rows[::25], rows, 5, queries_per_task=20, candidates_per_task=400
    )
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "Broadcast" not in physical_plan(result_df)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows[::25], rows, 5))


def test_bounds_prune_most_pairs_without_dropping_top_k():
    vectors = np.floor(32 * np.random.default_rng(0).standard_normal((5000, 64)))
    query_indices, candidate_indices, scores = VerticalIndex(vectors).contenders(
        vectors[:32], 6
    )
    exact = vectors[:32] @ vectors.T
    assert len(scores) < 0.01 * exact.size and np.array_equal(
        scores, exact[query_indices, candidate_indices]
    )
    top_k_pairs = np.argwhere(exact >= np.sort(exact)[:, [-6]])
    assert set(map(tuple, top_k_pairs)) <= set(zip(query_indices, candidate_indices))


@pytest.mark.parametrize("exclude_own_key", [True, False])
def test_handles_edge_cases_and_skips_invalid_rows(spark, exclude_own_key):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [1, 1, 1]),
        (3, [1, 1, 1]),
        (4, [-9]),
        (5, [0, 0]),
    ]
    valid_rows += [(6, [value, 1]) for value in range(30)]
    rows = [*valid_rows, (None, [9, 9]), (7, None), (8, [1, None]), (9, [2**62, 1])]
    result_df = run_top_k_search(spark, rows, rows, 3, exclude_own_key=exclude_own_key)
    assert_same_rows(
        result_df.collect(),
        brute_force_top_k(valid_rows, valid_rows, 3, exclude_own_key),
    )


def test_handles_fewer_than_k_candidates(spark):
    one_row = [(1, [2])]
    two_rows = [(1, [2]), (2, [-3])]
    assert run_top_k_search(spark, one_row, two_rows, 5).collect() == [(1, 1, 2, -6)]
    for queries, candidates in [(one_row, one_row), ([], two_rows), (one_row, [])]:
        assert run_top_k_search(spark, queries, candidates, 5).collect() == []


def test_nearest_embeddings_job_matches_sql(spark, sample_dir, tmp_path):
    vectors = [
        [0.5, -0.001],
        None,
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
        [-0.3, 0.7],
    ] * 3
    rows = [(25 * i, vector) for i, vector in enumerate(vectors)]
    edge_case_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    for data_dir in (sample_dir, store(tmp_path, "embeddings", edge_case_df)):
        result_df = jobs.nearest_embeddings(spark, data_dir)
        assert_matches_sql(result_df, jobs_sql.NEAREST_EMBEDDINGS, data_dir)
