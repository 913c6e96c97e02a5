"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Standard LSH finds a close pair with high probability. A covering family of bit masks (Pagh,
"Locality-sensitive Hashing without False Negatives", 2016) guarantees it: for any ``radius``
differing bits, at least one mask excludes them all, so the pair collides in that mask's table.

Texts are never shuffled. Identical fingerprints are deduplicated, oversized buckets are split with
a covering family over their masked-out bits, and each bucket emits a spanning forest instead of
all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskmill.llm.batches import (
    byte_view,
    list_view,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_record_batch,
    slice_by_size,
    to_utf8_text,
    unique_column_name,
    with_computed_columns,
)
from riskmill.llm.components import connected_components, local_connected_components
from riskmill.llm.words import split_words
from riskmill.operators.skew import join_lookup
from riskmill.runtime import broadcast_if_small, checkpoint, stage

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_LIMIT = 256
HASH_SEED = 42

_ALL_BITS = 2**64 - 1
_MAX_RADIUS = 5
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_MAX_PAIRS_PER_CHUNK = 4_000_000


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``: the bits set in over half of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    words forms a single shingle. Null texts and texts without words get fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    schema = pa.schema({"fingerprint": pa.int64()})
    return with_computed_columns(
        docs, to_utf8_text(text), schema, lambda: compute, 1 << 20
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's minimum key).

    A group is a connected component of fingerprints within Hamming distance ``radius``, so texts
    without words share a group. Duplicate rows are preserved, and ``component_id`` is null only if
    all keys in the group are null. Other columns are ignored, and empty input returns no rows.
    """
    members = docs.select(col(key).alias("member"), col(text).alias("text"))
    return _with_representatives(members, shingle_words, radius).toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ``key`` in each near-duplicate group, with all its columns.

    Null keys sort last. Among rows with the same key and text, an arbitrary one is kept.
    """
    member_col = unique_column_name(docs, "member")
    member_id = struct(col(key).isNull(), col(key), xxhash64(to_utf8_text(text)))
    members = docs.select(member_id.alias("member"), col(text).alias("text"))
    duplicates = checkpoint(
        _with_representatives(members, shingle_words, radius)
        .groupBy(col("member").alias(member_col), expr("member = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_docs = docs.withColumn(member_col, member_id)
    deduped = keyed_docs.join(
        broadcast_if_small(duplicates.select(member_col)), member_col, "left_anti"
    )
    repeated_representatives = duplicates.filter("leads").select(member_col)
    if not repeated_representatives.isEmpty():
        copies = keyed_docs.join(
            broadcast_if_small(repeated_representatives), member_col, "left_semi"
        )
        deduped = deduped.union(copies.dropDuplicates([member_col]))
    return deduped.drop(member_col)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks such that any ``radius`` bits outside ``fixed_bits`` are unset in at least one.

    Each free bit and each mask is assigned a non-zero vector of ``radius + 1`` bits. A mask
    includes the bits whose vectors are not orthogonal to its own, and any ``radius`` vectors have
    a common orthogonal vector. All masks include ``fixed_bits`` and are signed, like Spark longs.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"The radius must be between 0 and {_MAX_RADIUS}")
    # With the unit vectors first, every mask gains a bit as long as more than ``radius`` are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    masks = set()
    for vector in vectors:
        set_bits = (
            bit
            for bit, v in zip(free_bits, cycle(vectors))
            if (v & vector).bit_count() % 2
        )
        mask = fixed_bits & _ALL_BITS | sum(1 << bit for bit in set_bits)
        masks.add(mask - (mask >> 63 << 64))
    return sorted(masks)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all close fingerprint pairs.

    Expects distinct fingerprints. A bucket larger than ``bucket_limit`` is split using a covering
    family over its masked-out bits. Each split roughly halves those bits, and ``n`` of them allow
    only ``2**n`` fingerprints, so a few iterations bring every bucket within the limit.
    """
    if bucket_limit < 2**radius:
        raise ValueError("A bucket must have room for 2**radius fingerprints")
    bucket_cols = ["mask", "key"]
    members = _assign_buckets(
        fingerprints.select("fingerprint", expr("0L AS mask")), [0], radius
    )
    finalized = []
    while True:
        sizes = members.groupBy(*bucket_cols).count()
        oversized = checkpoint(
            sizes.filter(col("count") > bucket_limit).select(*bucket_cols)
        )
        oversized_masks = oversized.agg(collect_set("mask")).first()[0]
        if not oversized_masks:
            break
        oversized = broadcast_if_small(oversized)
        finalized.append(members.join(oversized, bucket_cols, "left_anti"))
        refined = _assign_buckets(
            members.join(oversized, bucket_cols, "left_semi"), oversized_masks, radius
        )
        members = checkpoint(refined.distinct())
    buckets = (
        reduce(DataFrame.unionByName, finalized, members)
        .groupBy(*bucket_cols)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    return map_batches(
        buckets.select("members"), partial(_find_bucket_edges, radius), _EDGE_SCHEMA
    )


def _with_representatives(
    members: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each ``member`` with its fingerprint and ``leader`` (its group's minimum member)."""
    fingerprinted = stage(
        with_fingerprints(members, shingle_words).select("member", "fingerprint")
    )
    aggregations = F.min("member").alias("first"), count("*").alias("copies")
    distinct = stage(fingerprinted.groupBy("fingerprint").agg(*aggregations))
    labels = connected_components(find_spanning_edges(distinct, radius)).toDF(
        "fingerprint", "label"
    )
    grouped = checkpoint(
        distinct.join(labels, "fingerprint", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    min_members = checkpoint(
        grouped.groupBy("label").agg(F.min("first").alias("leader"))
    )
    representatives = join_lookup(grouped, min_members, "label").select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprinted, representatives, "fingerprint").select(
        "member", "fingerprint", coalesce("leader", "member").alias("leader")
    )


def _assign_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one bucket per mask in the family that refines its ``mask``."""
    families = (
        f"{mask}L, array({', '.join(f'{refined}L' for refined in covering_masks(radius, mask))})"
        for mask in masks
    )
    return members.selectExpr(
        "fingerprint", f"explode(map({', '.join(families)})[mask]) AS mask"
    ).selectExpr("mask", "fingerprint & mask AS key", "fingerprint")


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        for span in slice_by_size(
            buckets.value_lengths().to_numpy().astype(np.int64) ** 2,
            _MAX_PAIRS_PER_CHUNK,
        ):
            members, offsets = list_view(buckets[span])
            roots = members[
                local_connected_components(
                    len(members), *_find_close_pairs(members, offsets, radius)
                )
            ]
            non_root = roots != members
            yield to_record_batch([members[non_root], roots[non_root]], _EDGE_SCHEMA)


def _find_close_pairs(
    members: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of same-bucket pairs within ``radius`` bits, vectorised across buckets."""
    bits = members.view(np.uint64)
    ends = offsets[1:][offsets_to_parent_indices(offsets)]
    pairs, left = [], np.arange(len(members))
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < ends[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius]
        pairs.append([matches, matches + gap])
    return np.hstack(pairs)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a slice of one contiguous buffer.
    buffer, word_starts = byte_view(pc.binary_join_element_wise(words.values, "", " "))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(shingle_offsets)
    starts = (
        np.arange(len(text_indices)) + (words.offsets - shingle_offsets)[text_indices]
    )
    stops = np.minimum(starts + shingle_words, words.offsets[1:][text_indices])
    slices = map(slice, word_starts[starts].tolist(), (word_starts[stops] - 1).tolist())
    shingles = map(buffer.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty = np.flatnonzero(n_shingles)
    for byte, plane in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            votes = np.add.reduceat(
                plane >> bit & 1, shingle_offsets[nonempty], dtype=np.int32
            )
            fingerprints[nonempty[votes > n_shingles[nonempty] // 2]] |= np.uint64(
                1 << 8 * byte + bit
            )
    return [fingerprints.view(np.int64)]
