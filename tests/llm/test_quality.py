"""Test text statistics against a Python reference and robust estimates with injected outliers."""

import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from riskmill.llm import jobs, quality
from riskmill.llm.outliers import (
    Feature,
    RobustModel,
    chi_squared_cdf,
    chi_squared_quantile,
)
from riskmill.operators.columns import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicates,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FEATURES_2D = {"u": Feature("u", 0.01), "v": Feature("v", 0.01)}
POINTS_SCHEMA = "lang string, source string, u double, v double"


def compute_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def mahalanobis(centred, covariance):
    return (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)


def compute_reference_mcd_distances(points):
    """Return squared distances from a reweighted MCD fit with exact subsets and random restarts."""

    def estimate(subset, support_fraction):
        correction = support_fraction / chi_squared_cdf(
            chi_squared_quantile(support_fraction, 2), 4
        )
        covariance = correction * np.cov(subset.T, bias=True) + 0.01**2 * np.eye(2)
        return np.linalg.det(covariance), mahalanobis(
            points - subset.mean(axis=0), covariance
        )

    trials, rng = [], np.random.default_rng(1)
    for _ in range(10):
        trial = estimate(rng.choice(points, 3), 0.5)
        for _ in range(20):
            trial = estimate(
                points[np.argsort(trial[1])[: (len(points) + 3) // 2]], 0.5
            )
        trials.append(trial)
    _, distances = min(trials, key=lambda trial: trial[0])
    return estimate(points[distances <= chi_squared_quantile(0.975, 2)], 0.975)[1]


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    chars = ["a", "b", "é", " ", " ", "\n", "\r", "\xa0", "#", "|", "."]
    rows = make_edge_case_rows() + make_document_rows(
        ["".join(rng.choices(chars, k=n)) for n in range(400)]
    )
    stats_df = quality.with_statistics(
        create_documents_df(spark, rows, "n_words", "BASE_FAILED")
    )
    assert_same_rows(
        stats_df.select("doc_id", *BASE_STAT_COLUMNS).collect(),
        ((doc_id, *compute_base_statistics(text)) for doc_id, text, *_ in rows),
    )


def test_chi_squared_matches_published_values():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
    assert chi_squared_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_detects_outliers_at_one_third_contamination(spark, many_partitions):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 2000)
    points = np.vstack([inliers, rng.normal([2.5, -2.5], 0.8, (1000, 2))])
    points_df = create_small_dataframe(
        spark, [("x", "y", *point) for point in points.tolist()], POINTS_SCHEMA
    )
    scored_df = RobustModel.fit(
        points_df, FEATURES_2D, ["lang", "source"]
    ).with_distances(points_df)
    distance_by_u = {row.u: row.distance for row in scored_df.collect()}
    distances = np.array([distance_by_u[u] for u in points[:, 0]])
    assert distances == pytest.approx(
        compute_reference_mcd_distances(points), rel=0.05, abs=0.05
    )

    threshold = chi_squared_quantile(0.999, 2)
    centred = points - points.mean(axis=0)
    classical_distances = mahalanobis(centred, np.cov(points.T))
    assert (
        fmean(classical_distances[2000:] > threshold)
        < 0.05
        < 0.99
        < fmean(distances[2000:] > threshold)
    )
    assert fmean(distances[:2000] > threshold) < 0.01


def test_fits_centre_per_group_with_fallback_for_small_groups(spark, no_broadcasts):
    rng = random.Random(2)
    groups = {("a", "big"): (0, 400), ("a", None): (20, 100), (None, "a"): (40, 100)}
    groups |= {
        ("b", "big"): (60, 100),
        ("b", "small"): (80, 5),
        ("c", "small"): (100, 5),
    }
    rows = [
        (*group, rng.gauss(centre), rng.gauss())
        for group, (centre, size) in groups.items()
        for _ in range(size)
    ]
    model = RobustModel.fit(
        create_small_dataframe(spark, rows, POINTS_SCHEMA),
        FEATURES_2D,
        ["lang", "source"],
    )
    probes = [(*group, float(u), 0.0) for group in groups for u in range(0, 101, 20)]
    inliers_df = model.with_distances(
        create_small_dataframe(spark, probes, POINTS_SCHEMA)
    ).filter("distance < 9")
    assert {row[:2]: row.u for row in inliers_df.collect()} == dict(
        zip(groups, [0, 20, 40, 60, 60, 0])
    )


def test_drops_only_low_quality_text_when_one_third_are_duplicates(spark):
    rng = random.Random(3)
    clean_texts = [
        generate_text(rng, words=rng.randint(60, 400)) for _ in range(150)
    ] + [generate_text(rng)] * 90
    clean_texts.append(generate_text(rng, words=30_000))
    noisy_texts = [
        generate_text(rng).replace(" ", sep)
        for sep in (" | ", "### ", " 2025-01-01 ") * 8
    ]
    rows = make_document_rows(
        [*clean_texts, *noisy_texts, None, "", "short", "spam and eggs " * 40]
    )
    rows += [rows[0], (None, clean_texts[1], None, None)]
    docs_df = create_documents_df(
        spark, rows, "kept", "row", "distance", "n_words", "_x", "group_0"
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [*rows[: len(clean_texts)], *rows[-2:]]
    assert_same_rows(
        filtered_df.collect(), ((*row, *["extra"] * 6) for row in expected)
    )


@pytest.mark.parametrize("edited", [False, True], ids=["exact", "near"])
def test_drops_low_quality_duplicates_that_dominate_a_source(spark, edited):
    rng = random.Random(4)
    clean_rows = [
        (doc_id, generate_text(rng, words=rng.randint(60, 400)), "north", source)
        for doc_id, source in enumerate(["books", "books", "web"] * 200)
    ]
    noisy_text = generate_text(rng, words=200).replace(" ", " | ")
    texts = make_near_duplicates(rng, noisy_text, 400) if edited else [noisy_text] * 400
    sources = ["web"] * 300 + ["mirror"] * 100
    duplicate_rows = [
        (1000 + n, text, "north", sources[n]) for n, text in enumerate(texts)
    ]
    filtered_df = quality.drop_low_quality(
        create_documents_df(spark, clean_rows + duplicate_rows, "family")
    )
    assert_same_rows(filtered_df.collect(), ((*row, "extra") for row in clean_rows))


def test_family_key_depends_only_on_text(spark, many_partitions):
    rng = random.Random(5)
    texts = [None, *(generate_text(rng, words=size) for size in range(5, 205))]
    rows = make_document_rows(texts + rng.sample(texts, len(texts)))
    family_rows = (
        quality.with_statistics(create_documents_df(spark, rows))
        .select("text", "family")
        .collect()
    )
    assert (
        len(set(family_rows)) == len({row.family for row in family_rows}) == len(texts)
    )


def test_falls_back_to_base_rules_with_too_few_documents(spark):
    stats_df = quality.with_statistics(
        create_documents_df(spark, make_edge_case_rows())
    )
    results = quality.with_quality_flags(
        stats_df, quality.fit_quality_model(stats_df)
    ).collect()
    assert {(row.base_failed, row.distance, row.kept) for row in results} == {
        (True, None, False),
        (False, None, True),
    }


def test_quality_job_matches_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        assert results_by_id[doc["doc_id"]][1:7] == compute_base_statistics(doc["text"])
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    assert not any(
        row.kept
        for row, is_high_quality in labelled
        if not is_high_quality or row.base_failed
    )
    assert (
        fmean(
            row.kept
            for row, is_high_quality in labelled
            if is_high_quality and not row.base_failed
        )
        > 0.99
    )
