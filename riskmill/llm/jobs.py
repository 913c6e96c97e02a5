"""Jobs that run each corpus operator on a full input table and return a compact result.

Large outputs, such as token ids and payloads, are reported as digests. Folds are assigned from the
CRC-32 of ``doc_id`` cast to string, so they are reproducible across engines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from riskmill.llm import bpe, quality, warc
from riskmill.llm.language import LanguageModel
from riskmill.llm.lm_scoring import cross_entropy_difference
from riskmill.llm.packing import (
    SequenceLimits,
    build_instruction_pairs,
    pack_documents,
    pack_instructions,
    explode_segments,
)
from riskmill.llm.simhash import find_near_duplicate_groups
from riskmill.llm.tables import read_documents, read_table
from riskmill.llm.token_files import read_token_files, write_token_files
from riskmill.llm.top_k import quantize, top_k_inner_products
from riskmill.llm.toxicity import ToxicityModel
from riskmill.runtime import broadcast_if_small, resolve_output_folder, stage

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 0
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1792)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    flags = broadcast_if_small(
        positive_labels.selectExpr("doc_id", "true AS good").distinct()
    )
    docs = (
        read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(flags, "doc_id", "left")
    )
    return cross_entropy_difference(docs, col("good"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded = bpe.encode(read_documents(spark, data_dir)).select("doc_id", "ids")
    return bpe.decode(encoded).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position."""
    segments = explode_segments(
        pack_documents(read_documents(spark, data_dir), PACKING_END_ID)
    )
    return segments.drop("ids")


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each assistant turn with its prompt, within token, segment and loss-token limits."""
    pairs = build_instruction_pairs(read_table(spark, data_dir, "conversations"))
    sequences = pack_instructions(
        pairs, PACKING_END_ID, INSTRUCTION_LIMITS, key="conv_id"
    )
    summary_cols = size("segments").alias("n_segments"), crc32("ids").alias("ids_crc32")
    return sequences.select("sequence_id", "n_tokens", "loss_tokens", *summary_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its quality rule and per-group outlier results."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", *quality.GROUP_COLUMNS
    )
    stats_df = stage(quality.with_statistics(docs).drop("text"))
    flagged_df = quality.with_quality_flags(
        stats_df, quality.fit_quality_model(stats_df)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    model = LanguageModel.fit(docs.filter("held_out IS NOT TRUE"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the documents and score all of them."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    labels = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs.filter("held_out IS NOT TRUE"), labels)
    return model.score(docs).select("doc_id", "held_out", "score", "predicted")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read each record back by offset."""
    folder = resolve_output_folder(spark, output_dir, "warc")
    streams = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{folder}/streams"
    )
    warc.normalise_archives(streams, f"{folder}/seekable")
    return warc.read_records(warc.read_index(spark, f"{folder}/seekable")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids, then read back and summarize each one."""
    folder = resolve_output_folder(spark, output_dir, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, TOKEN_FILE_END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
