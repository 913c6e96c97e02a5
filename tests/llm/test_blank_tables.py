"""Tests that run each job on tables with populated keys but null or blank content."""

from functools import partial

from riskmill.llm import jobs
from riskmill.operators.columns import create_small_dataframe
from riskmill.runtime import run_concurrently
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_document_rows, store

BLANK_TABLES = {
    "documents": (DOCUMENTS_SCHEMA, make_document_rows([None, "", " \n"] * 3)),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(key, 1, 1) for key in range(9)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(key, None, None) for key in range(9)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(key, []) for key in range(9)],
    ),
}
EXPECTED_ROW_COUNTS = {
    jobs.lm_scores: 9,
    jobs.bpe_round_trip: 9,
    jobs.simhash_groups: 9,
    jobs.nearest_embeddings: 5,
    jobs.packed_pieces: 9,
    jobs.quality_verdicts: 9,
    jobs.language_predictions: 9,
    jobs.toxicity_scores: 9,
    jobs.warc_round_trip: 9,
    jobs.token_file_round_trip: 9,
}


def test_jobs_return_expected_row_counts_on_blank_input(spark, tmp_path):
    for name, (schema, rows) in BLANK_TABLES.items():
        store(tmp_path, name, create_small_dataframe(spark, rows, schema))

    def count_rows(job):
        return len(job(spark, tmp_path).collect())

    counts = run_concurrently(
        spark, *(partial(count_rows, job) for job in EXPECTED_ROW_COUNTS)
    )
    assert dict(zip(EXPECTED_ROW_COUNTS, counts)) == EXPECTED_ROW_COUNTS
