"""Tests that each corpus pipeline stage applies its filter and retains clean documents."""

import random
from collections import Counter

import corpus_pipeline
from riskmill.runtime import stage
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    library_ids,
    generate_text,
    store,
    read_table_rows,
)
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


def test_each_stage_drops_only_expected_rows(spark):
    rng = random.Random(1)
    clean = [
        (doc_id, generate_text(rng, lang), lang, "web")
        for doc_id, lang in enumerate([*SYLLABLES] * 60)
    ]
    clean += [
        (200, generate_text(rng, words=20_000), "north", None),
        (None, generate_text(rng), None, "web"),
    ]
    unidentified = [(300, None, "north", "web"), (301, "", None, None)]
    unidentified += [(302, "1 2 " * 99, "east", "")]
    low_quality = [(400, generate_text(rng, words=20), "north", "web")]
    low_quality += [(401, generate_text(rng).replace(" ", "$$ "), "north", "web")]
    duplicates = [
        clean[0],
        (500, *clean[1][1:]),
        (501, clean[-2][1] + " ul", "north", "web"),
    ]
    rows = clean + duplicates + low_quality + unidentified
    docs = create_documents_df(
        spark, rows, "score", "kept", "fingerprint", "row", "ids"
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_stage), dropped in zip(
        filters, (unidentified, low_quality, duplicates), strict=True
    ):
        filtered_df, rows = (
            stage(apply_stage(spark, docs, "unused")),
            rows[: -len(dropped)],
        )
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(
            filtered_df.collect(), ((*row, *["extra"] * 5) for row in rows)
        )
        docs = filtered_df
    packed_lengths = Counter()
    for piece in pack(spark, docs, "unused").collect():
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text, *_ in clean
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = store(tmp_path, "documents", create_documents_df(spark, []))
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_pipeline_deduplicates_and_packs_despite_executor_loss(spark, sample_dir):
    pieces = corpus_pipeline.run(spark, sample_dir)
    simulate_executor_loss(spark)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    packed_texts = [
        texts[piece.doc_id] for piece in pieces.filter("start = 0").collect()
    ]
    assert len(set(packed_texts)) == len(packed_texts) > 0.7 * len(texts)
