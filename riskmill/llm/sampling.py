"""Size-bounded, deduplicated text samples for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    min_by,
    octet_length,
    row_number,
    xxhash64,
)

from riskmill.llm.batches import with_computed_columns
from riskmill.llm.families import NO_FAMILY, compute_family_hashes
from riskmill.llm.words import split_words
from riskmill.runtime import checkpoint

_FAMILY_SCHEMA = pa.schema({"family": pa.int64()})


@dataclass(frozen=True)
class SampleLimits:
    """Maximum text count and total text bytes in a sample, both split evenly across classes."""

    texts: int
    text_bytes: int


def with_text_keys(df: DataFrame) -> DataFrame:
    """Replace ``text`` with columns that are cheap to shuffle: ``digest``, ``size`` and ``draw``.

    ``digest`` is a hash of the text. ``draw``, the sampling key, is a hash of its family, so
    near-duplicates share it.
    """
    hashed_df = df.withColumns(
        {"digest": xxhash64("text"), "size": octet_length("text")}
    )
    family_df = with_computed_columns(
        hashed_df, col("text"), _FAMILY_SCHEMA, lambda: _compute_family_column, 1 << 18
    )
    sampling_key = expr(f"xxhash64(IF(family = {NO_FAMILY}, digest, family))")
    return family_df.withColumn("draw", sampling_key).drop("text", "family")


def draw_stratified_sample(
    texts: DataFrame, keys_df: DataFrame, n_classes: int, limits: SampleLimits
) -> DataFrame:
    """Sample each of ``n_classes`` classes, returning ``label``, ``draw`` and the full ``text``.

    ``keys_df`` holds the ``label`` and text keys of the eligible rows of ``texts``. The sample has
    one text for each of the smallest ``draw`` values, so it is independent of ids, row order and
    partitioning, and exact or near-duplicates cannot dominate it. Texts are never truncated: any
    text larger than a quarter of its class's byte budget is skipped.
    """
    max_texts = max(limits.texts // n_classes, 1)
    max_bytes = limits.text_bytes // n_classes
    deduped_keys = checkpoint(
        keys_df.filter(col("size") <= max_bytes / 4)
        .groupBy("label", "draw")
        .agg(F.min("digest").alias("digest"), min_by("size", "digest").alias("size"))
    )
    # Hashes are uniform, so this leaves each task about twice the per-class quota to rank.
    is_candidate = (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * max_texts + 20
    label_window = Window.partitionBy("label").orderBy("draw")
    within_limits = (row_number().over(label_window) <= max_texts) & (
        F.sum("size").over(label_window) <= max_bytes
    )
    sampled_keys = (
        deduped_keys.join(broadcast(deduped_keys.groupBy("label").count()), "label")
        .filter(is_candidate)
        .select("label", "draw", "digest", within_limits.alias("within"))
        .filter("within")
    )
    return (
        texts.select("text", xxhash64("text").alias("digest"))
        .join(broadcast(sampled_keys), "digest")
        .select("label", "draw", "text")
        .distinct()
    )


def _compute_family_column(texts: pa.Array) -> list:
    return [compute_family_hashes(split_words(texts))]
