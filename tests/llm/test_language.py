"""Tests for character n-grams, stratified sampling, FTRL and held-out language identification."""

import random
import re
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from riskmill.llm import jobs
from riskmill.llm.ftrl import Ftrl, fit_temperature, softmax
from riskmill.llm.language import LanguageModel, drop_unidentified
from riskmill.llm.ngrams import CharacterNgrams, SparseRows
from riskmill.llm.sampling import SampleLimits, draw_stratified_sample, with_text_keys
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    store,
    read_table_rows,
)
from tests.support import assert_same_rows


def make_labelled_rows(rng, num_rows, num_words):
    languages = rng.choices(list(SYLLABLES), k=num_rows)
    return [
        (i, generate_text(rng, lang, num_words), lang, None)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(random.Random(1), 150, 40) + make_edge_case_rows()
    return LanguageModel.fit(create_documents_df(spark, rows))


def test_ngram_counts_match_reference(spark):
    ngrams = CharacterNgrams((1, 2, 4), 22)
    texts = [row[1] or "" for row in make_edge_case_rows()[:7]]
    texts += ["Àb, àB1 🙂x", generate_text(random.Random(1), "east", 30)]
    features = ngrams.counts(pa.array(texts))
    expected_doc_freqs = Counter()
    for row_index, text in enumerate(texts):
        words = [
            f" {word} " for word in re.findall(r"[^\t-\r -@\[-`{-~]+", text.lower())
        ]
        expected_counts = Counter(
            word[i : i + n]
            for word in words
            for n in (1, 2, 4)
            for i in range(len(word) - n + 1)
        )
        del expected_counts[" "]
        assert sorted(features.row(row_index)[1]) == sorted(expected_counts.values())
        expected_doc_freqs.update(set(expected_counts))
    doc_freqs = ngrams.text_frequencies(
        create_documents_df(spark, make_document_rows(texts))
    )
    assert sorted(doc_freqs[doc_freqs > 0]) == sorted(expected_doc_freqs.values())


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    text_sql = "CASE WHEN id % 3 = 0 THEN 'copy' WHEN id % 2 = 0 THEN string(id) ELSE rpad(id, 100) END"
    labelled_df = spark.range(9000).selectExpr("id % 2 AS label", f"{text_sql} AS text")
    limits = SampleLimits(texts=100, text_bytes=4000)
    sample, repartitioned_sample = (
        sorted(draw_stratified_sample(df, with_text_keys(df), 2, limits).collect())
        for df in (labelled_df, labelled_df.repartition(5))
    )
    assert sample == repartitioned_sample and len(set(sample)) == len(sample)
    assert Counter(row.label for row in sample) == {0: 50, 1: 20}


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=2000)
    columns = np.column_stack([labels, rng.integers(3, 200, size=2000)]).ravel()
    rows = SparseRows(np.arange(0, 4001, 2), columns, np.ones(4000))
    sparse, dense = (
        Ftrl(l1=l1).fit(rows, labels, np.arange(2000), (200, 3)) for l1 in (2.0, 0.0)
    )
    assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not sparse[3:].any() and dense[3:].any(axis=1).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 4))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_short_unseen_texts_are_identified(spark, model):
    predictions = model.predict(
        create_documents_df(spark, make_labelled_rows(random.Random(2), 300, 4))
    ).collect()
    assert fmean(row.lang_pred == row.lang for row in predictions) > 0.99
    assert fmean(row.score for row in predictions) > 0.8


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = (
        generate_text(rng, "north", 3)
        + " " * 400_000
        + generate_text(rng, "east", 2000)
    )
    assert (
        model.predict(create_documents_df(spark, make_document_rows([text])))
        .first()
        .lang_pred
        == "east"
    )


def test_prediction_and_filtering_handle_edge_cases(spark, model):
    docs = create_documents_df(
        spark, make_edge_case_rows(), "score", "lang_pred", "row"
    )
    rows_with_letters = [
        row for row in docs.collect() if any(map(str.isalpha, row.text or ""))
    ]
    for row in model.predict(docs).collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred in SYLLABLES) == any(
            row.text == doc.text for doc in rows_with_letters
        )
        assert (row.lang_pred == "und") == (row.score == 0)
    assert_same_rows(
        drop_unidentified(docs, model, min_score=0).collect(), rows_with_letters
    )
    confident_ids = (
        model.predict(docs).filter("score >= 0.9").select("doc_id").collect()
    )
    assert 0 < len(confident_ids) < len(rows_with_letters)
    assert_same_rows(
        drop_unidentified(docs, model, 0.9).select("doc_id").collect(), confident_ids
    )

    empty_model = LanguageModel.fit(docs.filter("lang IS NULL"))
    assert {
        (row.lang_pred, row.score) for row in empty_model.predict(docs).collect()
    } == {("und", 0)}
    assert_same_rows(drop_unidentified(docs, empty_model).collect(), rows_with_letters)
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_job_is_accurate_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")
    held_out = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "secret"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    data_dir = store(tmp_path, "documents", pa.Table.from_pylist(masked_docs))
    result = jobs.language_predictions(spark, data_dir).collect()
    assert len(result) == len(docs) and {r.doc_id for r in result if r.held_out} == set(
        held_out
    )
    assert "secret" not in {row.lang_pred for row in result}
    assert (
        fmean(row.lang_pred == held_out[row.doc_id] for row in result if row.held_out)
        > 0.98
    )
