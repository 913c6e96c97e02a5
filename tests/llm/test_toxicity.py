"""Test positive-unlabelled learning, using made-up nonsense words as insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskmill.llm import jobs
from riskmill.llm.pu_learning import non_negative_risk, sigmoid
from riskmill.llm.toxicity import ToxicityModel
from riskmill.operators.columns import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicates,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    store,
    read_table_rows,
)
from tests.support import assert_same_rows, pairwise_auc

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zogwump", "fleemix", "drazzit"]


def generate_toxic_text(rng, suffixes=("", "s", "y")):
    insults = (rng.choice(INSULTS) + rng.choice(suffixes) for _ in range(3))
    return "".join(f"{generate_text(rng, words=40)}{insult} " for insult in insults)


def test_pu_risk_equals_supervised_risk_with_true_prior():
    positives, negatives = np.random.default_rng(0).normal([[1], [-1]], 1, (2, 100))
    logits = np.concatenate([positives, positives, *[negatives] * 3])
    is_positive = np.arange(500) < 100
    risk, gradients = non_negative_risk(logits, is_positive, 0.25)
    assert risk == pytest.approx(
        np.mean(0.25 * sigmoid(-positives) + 0.75 * sigmoid(negatives))
    )
    for i in (0, 499):
        perturbed_risk, _ = non_negative_risk(
            logits + 1e-6 * (np.arange(500) == i), is_positive, 0.25
        )
        assert gradients[i] == pytest.approx((perturbed_risk - risk) / 1e-6, rel=1e-3)


def test_gradient_is_reversed_when_positives_are_overfitted():
    risk, gradients = non_negative_risk(
        np.array([5.0, -5.0]), np.array([True, False]), 0.5
    )
    assert risk == pytest.approx(0.5 * sigmoid(-5.0))
    assert gradients[0] > 0 > gradients[1]


def test_detects_unlabelled_toxic_text_from_few_positive_labels(spark):
    rng = random.Random(1)
    rows = make_document_rows(
        [
            generate_toxic_text(rng) if doc_id % 5 == 0 else generate_text(rng)
            for doc_id in range(1000)
        ]
    )
    labels = [(doc_id, 1) for doc_id in range(0, 250, 5)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    model = ToxicityModel.fit(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        0.2,
    )

    unseen_texts = [generate_toxic_text(rng, ["ish", "ERS!"]) for _ in range(30)]
    unseen_texts.append(" " * 300_000 + generate_toxic_text(rng))
    edge_case_rows = [(-1, *rest) for _, *rest in make_edge_case_rows()] + [
        (-5, text, None, None) for text in unseen_texts
    ]
    scored = model.score(
        create_documents_df(spark, rows + edge_case_rows, "score", "predicted")
    ).collect()
    assert len(scored) == len(rows + edge_case_rows)
    assert all(
        row.predicted == (row.doc_id % 5 == 0) == (0.5 <= row.score <= 1)
        for row in scored
    )


@pytest.mark.parametrize("reviewed", [False, True], ids=["unreviewed", "confirmed"])
def test_model_is_robust_to_many_near_duplicates(spark, reviewed):
    rng = random.Random(2)
    texts = [
        generate_toxic_text(rng) if doc_id % 5 == 0 else generate_text(rng)
        for doc_id in range(1000)
    ]
    near_duplicates = make_near_duplicates(
        rng,
        generate_toxic_text(rng)
        + generate_toxic_text(rng)
        + generate_text(rng, "south"),
        500,
    )
    positive_ids = [*range(0, 250, 5), *(range(1000, 1500, 4) if reviewed else [])]
    docs_df = create_documents_df(spark, make_document_rows(texts + near_duplicates))
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in positive_ids], LABELS_SCHEMA
    )
    scored = ToxicityModel.fit(docs_df, labels_df, 0.2).score(docs_df).collect()
    flagged_ids = {row.doc_id for row in scored if row.predicted}
    unique_toxic_ids = set(range(0, 1000, 5))
    duplicate_ids = set(range(1000, 1500))
    assert flagged_ids <= unique_toxic_ids | duplicate_ids
    # Without the near-duplicates, recall on the unique toxic documents is 97%.
    assert all(
        len(flagged_ids & toxic_ids) > 0.95 * len(toxic_ids)
        for toxic_ids in (unique_toxic_ids, duplicate_ids)
    )


def test_scores_default_to_prior_without_positive_labels(spark):
    docs_df = create_documents_df(
        spark, make_edge_case_rows(), "key", "toxic", "label", "draw"
    )
    model = ToxicityModel.fit(
        docs_df, create_small_dataframe(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert_same_rows({row[-2:] for row in model.score(docs_df).collect()}, [(0.2, 0)])
    empty_df = create_documents_df(spark, [])
    assert (
        ToxicityModel.fit(empty_df, create_small_dataframe(spark, [], LABELS_SCHEMA))
        .score(empty_df)
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="prior"):
        ToxicityModel.fit(docs_df, docs_df, prior=1.0)


def test_toxicity_job_ranks_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    ground_truth = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    result = jobs.toxicity_scores(spark, sample_dir).collect()
    held_out = [row for row in result if row.doc_id in ground_truth]
    assert all(row.held_out for row in held_out)
    assert (
        pairwise_auc((ground_truth[row.doc_id], row.score) for row in held_out) > 0.75
    )
    assert sum(
        row.predicted != ground_truth[row.doc_id] for row in held_out
    ) < 0.06 * len(held_out)

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in ground_truth)}
        for row in labels
    ]
    store(tmp_path, "labels", pa.Table.from_pylist(flipped_labels))
    store(
        tmp_path,
        "documents",
        pa.Table.from_pylist(read_table_rows(sample_dir, "documents")[::-1]),
    )
    assert_same_rows(jobs.toxicity_scores(spark, tmp_path).collect(), result)
