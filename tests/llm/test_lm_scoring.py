"""Tests for cross-entropy difference scoring against pure-Python reference n-gram models."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, lit

from riskmill.llm import jobs, lm_scoring
from riskmill.llm.lm_scoring import NgramSettings, cross_entropy_difference
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, pairwise_auc

END, UNKNOWN = " end", " unknown"


def tokenize(text):
    lowered = (text or "").replace("İ", "i").lower()
    return re.findall(r"[!-/:-@\[-`{-~]+|[^\t-\r !-/:-@\[-`{-~]+", lowered)


def compute_reference_scores(rows, settings):
    """Yield the expected scores for each row, using language "north" as the target corpus."""
    word_counts = Counter(
        word for row in rows if row[2] == "north" for word in tokenize(row[1])
    )
    vocabulary = {word for word, n in word_counts.items() if n >= settings.min_count}

    def extract_ngrams(text):
        """Return each token's (history, word) pairs, one per n-gram order."""
        words = [word if word in vocabulary else UNKNOWN for word in tokenize(text)]
        padded = [*[END] * settings.order, *words, END]
        positions = range(settings.order, len(padded))
        orders = range(settings.order)
        return [
            [(tuple(padded[i - n : i]), padded[i]) for n in orders] for i in positions
        ]

    def count_ngrams(texts):
        ngrams = [
            ngram
            for text in texts
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams) + Counter(history for history, _ in ngrams)

    def compute_cross_entropy(text, counts, excluded, scale):
        losses = []
        for token_ngrams in extract_ngrams(text):
            probability = 1 / (len(vocabulary) + 2)
            weight = len(vocabulary) + 2
            for ngram in token_ngrams:
                ngram_count, history_count = (
                    scale * (counts[key] - excluded[key]) for key in (ngram, ngram[0])
                )
                probability = (ngram_count + weight * probability) / (
                    history_count + weight
                )
                weight = settings.prior_weight
            losses.append(-math.log2(probability))
        return fmean(losses)

    target = count_ngrams(row[1] for row in rows if row[2] == "north")
    background = count_ngrams(row[1] for row in rows)
    for doc_id, text, lang, _ in rows:
        doc_counts = count_ngrams([text])
        target_entropy = compute_cross_entropy(
            text, target, doc_counts if lang == "north" else Counter(), 1
        )
        background_entropy = compute_cross_entropy(
            text, background, doc_counts, target[()] / background[()]
        )
        yield doc_id, doc_counts[
            ()
        ], target_entropy, background_entropy, target_entropy - background_entropy


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_from_sharded_counts_match_reference(
    spark, many_partitions, monkeypatch, order
):
    monkeypatch.setattr(lm_scoring, "ENTRIES_PER_SHARD", 5000)
    rng = random.Random(order)
    settings = NgramSettings(order, 2, 7.0)
    languages = rng.choices(["north", "south"], k=200)
    rows = [
        (100 + n, generate_text(rng, lang, n), lang, None)
        for n, lang in enumerate(languages)
    ]
    rows += make_edge_case_rows()
    docs = create_documents_df(spark, rows, "in_target", "score", "block")
    result = cross_entropy_difference(docs, col("lang") == "north", settings)
    assert_same_rows(result.collect(), compute_reference_scores(rows, settings))


def test_in_domain_texts_score_lower_regardless_of_target_membership(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, lang), lang, None)
        for n, lang in enumerate(["north", "south"] * 150)
    ]
    in_target = expr("lang = 'north' AND doc_id < 150")
    result = cross_entropy_difference(create_documents_df(spark, rows), in_target)
    scores = [row.score for row in sorted(result.collect())]
    assert fmean(scores[0:150:2]) == pytest.approx(fmean(scores[150::2]), abs=0.2)
    assert max(scores[0::2]) < min(scores[1::2]) and fmean(scores[0::2]) < 0 < fmean(
        scores[1::2]
    )


def test_handles_empty_target_and_empty_input(spark):
    scores = cross_entropy_difference(
        create_documents_df(spark, make_edge_case_rows()), lit(False)
    ).collect()
    assert [row.score for row in scores] == [0] * len(make_edge_case_rows())
    assert (
        cross_entropy_difference(create_documents_df(spark, []), lit(True)).collect()
        == []
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"w{i}" for i in range(70_000)]
    docs = [
        (words, "north"),
        (words[::-1], "north"),
        (words[::700] + ["other"], "south"),
    ]
    rows = [
        (doc_id, " ".join(tokens), lang, None)
        for doc_id, (tokens, lang) in enumerate(docs)
    ]
    result = cross_entropy_difference(
        create_documents_df(spark, rows), col("lang") == "north"
    )
    assert_same_rows(result.collect(), compute_reference_scores(rows, NgramSettings()))


def test_rejects_out_of_range_ngram_order(spark):
    docs = create_documents_df(
        spark, [(1, " ".join(f"w{n} w{n}" for n in range(7000)), None, None)]
    )
    with pytest.raises(ValueError, match="63 bits"):
        cross_entropy_difference(docs, lit(True), NgramSettings(order=5))
    with pytest.raises(ValueError, match="at least 1"):
        NgramSettings(order=0)


def test_job_scores_low_quality_documents_higher(spark, sample_dir):
    scores = {
        row.doc_id: row.score for row in jobs.lm_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(read_table_rows(sample_dir, "documents"))
    labels = read_table_rows(sample_dir, "labels")
    assert (
        pairwise_auc((1 - row["quality"], scores[row["doc_id"]]) for row in labels)
        > 0.7
    )
