"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target texts and a background model on the
whole corpus. Comparing them separates documents that resemble the target from those that are just
easy to predict. Both use the same vocabulary, order and smoothing, and the background counts are
scaled to the size of the target instead of being downsampled.

The vocabulary and count tables grow with the corpus, so they are never broadcast or collected.
Texts are materialized once as blocks, and each block makes two lookups against hash-partitioned
shards. The first maps its distinct words to vocabulary IDs. The second sends its distinct n-grams
with their local counts and returns the global counts used to score its tokens. This limits skew:
even the most frequent word or n-gram adds only one entry per block to a shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh32_intdigest

from riskmill.llm.batches import (
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_record_batch,
    iter_text_chunks,
    to_utf8_text,
)
from riskmill.llm.messages import (
    encode_number_runs,
    decode_number_runs,
    pack_numbers,
    pack_words,
    unpack_numbers,
    unpack_words,
    encode_word_runs,
    decode_word_runs,
)
from riskmill.llm.words import factorize, factorize_pairs, split_words
from riskmill.runtime import stage

ENTRIES_PER_SHARD = 2_000_000

# Word IDs are the digits of n-gram keys. IDs start at 1 so keys of different orders cannot collide.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

# Each token is a 1-based index into the block's words, or 0 for the end of a document.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "in_target": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "tokens": pa.binary(),
        "words": pa.binary(),
        "target_counts": pa.binary(),
        "n_words": pa.int64(),
        "n_target": pa.int64(),
        "n_background": pa.int64(),
    }
)
_MESSAGE_FIELDS = dict.fromkeys(["block", "shard", "size"], pa.int64())
_WORD_SCHEMA = pa.schema(
    _MESSAGE_FIELDS | dict.fromkeys(["words", "target"], pa.binary())
)
_WORD_ID_SCHEMA = pa.schema(
    _MESSAGE_FIELDS | {"ids": pa.binary(), "known_in_shard": pa.int64()}
)
_RESPONSE_SCHEMA = pa.schema(
    _MESSAGE_FIELDS | dict.fromkeys(["target", "background"], pa.binary())
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("keys", pa.binary()))
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens"], pa.int64())
    | dict.fromkeys(["target_entropy", "background_entropy", "score"], pa.float64())
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target; all
    others map to a single unknown token. Unigrams use add-one smoothing. Each higher order uses the
    order below it as a Dirichlet prior, weighted as ``prior_weight`` observations.
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 500.0

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("The order must be at least 1")


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    settings: NgramSettings = NgramSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_tokens``, both cross-entropies (bits per token) and ``score`` per row.

    ``score`` is ``target_entropy - background_entropy``; lower means more similar to the rows where
    ``in_target`` is true. Tokens are lowercased words, runs of punctuation and an end-of-document
    marker. Null or empty texts contain only that marker.

    Scoring is leave-one-out: a row's own n-grams are excluded from both models, so target rows get
    no advantage, although duplicates of the row still count. Rows with null or duplicate keys are
    scored normally. If there are no target rows, every score is 0. Other columns are ignored, and
    empty input produces an empty result.
    """
    input_df = docs.select(
        col(key).cast("long").alias("doc_id"),
        coalesce(in_target, lit(False)).alias("in_target"),
        to_utf8_text(text).alias("text"),
    )
    encoded_df = stage(map_batches(input_df, _encode_blocks, _BLOCK_SCHEMA))
    sum_exprs = (
        zeroifnull(F.sum(name)) for name in ("n_words", "n_target", "n_background")
    )
    n_words, n_target, n_background = encoded_df.agg(*sum_exprs).first()

    word_shards = _shard_count(docs, n_words)
    word_ids_df = stage(_look_up_word_ids(encoded_df, settings.min_count, word_shards))
    vocab_sizes_df = word_ids_df.groupBy("shard").agg(
        F.max("known_in_shard").alias("n")
    )
    vocab_size, max_shard_size = vocab_sizes_df.selectExpr(
        "zeroifnull(sum(n))", "zeroifnull(max(n))"
    ).first()
    base = _FIRST_WORD + word_shards * max_shard_size
    if base**settings.order >= 2**63:
        raise ValueError(
            "An n-gram must fit in 63 bits: lower the order or raise min_count"
        )

    ngram_shards = _shard_count(docs, n_background * max(settings.order - 1, 1))
    models = _ModelPair(
        settings, vocab_size, base, (n_target, n_background), ngram_shards
    )
    blocks_df = encoded_df.select("block", "doc_ids", "in_target", "lengths", "tokens")
    requests_df = _apply_per_block(
        blocks_df, word_ids_df, models.requests, _REQUEST_SCHEMA
    )
    counts_df = requests_df.groupBy("shard").applyInArrow(
        _aggregate_ngram_counts, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    responses_df = counts_df.unionByName(word_ids_df, allowMissingColumns=True)
    return _apply_per_block(
        blocks_df, responses_df, models.score, _SCORE_SCHEMA
    ).withColumnRenamed("doc_id", key)


def _shard_count(docs: DataFrame, n_entries: int) -> int:
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        n_entries // ENTRIES_PER_SHARD,
    )


def _look_up_word_ids(blocks_df: DataFrame, min_count: int, shards: int) -> DataFrame:
    """Return the vocabulary IDs of each block's words, with one row per block and shard."""
    words_df = blocks_df.select("block", "words", "target_counts")
    return (
        map_batches(words_df, partial(_shard_words, shards), _WORD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda word_requests: _assign_word_ids(word_requests, min_count, shards),
            from_arrow_schema(_WORD_ID_SCHEMA),
        )
    )


def _apply_per_block(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup by block ID and apply ``func`` to each block's single row and its responses."""
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda row, responses: func(row, responses), from_arrow_schema(schema)
    )


class _Block:
    """A block of tokenized documents, with an index of its distinct n-grams for each order."""

    def __init__(
        self, row: pa.Table, word_ids: pa.Table, order: int, base: int
    ) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.doc = offsets_to_parent_indices(self.offsets)
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)[
            self.doc
        ]
        vocab_ids = np.append(
            _BOUNDARY, decode_number_runs(word_ids.sort_by("shard"), "ids")
        )
        keys = lagged_ids = vocab_ids[unpack_numbers(row["tokens"][0], len(self.doc))]
        keys_by_order, self.ngram_at = [], []
        for context_size in range(order):
            if context_size:
                lagged_ids = self.preceding(lagged_ids, _BOUNDARY)
                keys = keys + lagged_ids * base**context_size
            unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
            self.ngram_at.append(inverse_indices + sum(map(len, keys_by_order)))
            keys_by_order.append(unique_keys)
        self.ngrams = np.concatenate(keys_by_order)

    def preceding(
        self, values: np.ndarray, fill_value: np.ndarray | float
    ) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = fill_value
        return lagged

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the n-grams by shard, and the sorted shard IDs."""
        hashes = self.ngrams.view(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(32)
        shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
        sort_indices = np.argsort(shard_ids, kind="stable")
        return sort_indices, shard_ids[sort_indices]


@dataclass(frozen=True)
class _ModelPair:
    """Model parameters that tasks need, excluding n-gram counts. Pairs are (target, background)."""

    settings: NgramSettings
    vocabulary_size: int
    base: int
    tokens: tuple[int, int]
    shards: int

    def requests(self, row: pa.Table, word_ids: pa.Table) -> pa.Table:
        block = _Block(row, word_ids, self.settings.order, self.base)
        sort_indices, sorted_shard_ids = block.by_shard(self.shards)
        shard_ids, sizes = np.unique(sorted_shard_ids, return_counts=True)
        count_ngrams = partial(np.bincount, minlength=len(sort_indices))
        target_counts = sum(
            count_ngrams(indices[block.in_target]) for indices in block.ngram_at
        )
        background_counts = sum(map(count_ngrams, block.ngram_at))
        packed = (
            encode_number_runs(values[sort_indices], sizes)
            for values in (target_counts, background_counts, block.ngrams)
        )
        block_ids = np.full(len(shard_ids), row["block"][0].as_py())
        return pa.table(
            to_record_batch([block_ids, shard_ids, sizes, *packed], _REQUEST_SCHEMA)
        )

    def score(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        word_ids = responses.filter(responses["ids"].is_valid())
        count_responses = responses.filter(responses["ids"].is_null()).sort_by("shard")
        block = _Block(row, word_ids, self.settings.order, self.base)
        sort_indices, _ = block.by_shard(self.shards)
        counts = np.empty((2, len(sort_indices)))
        counts[:, sort_indices] = [
            decode_number_runs(count_responses, name)
            for name in ("target", "background")
        ]
        doc_ngram_codes = (
            factorize_pairs(block.doc, indices) for indices in block.ngram_at
        )
        doc_ngram_counts = [
            np.bincount(codes).astype(np.int32)[codes] for codes in doc_ngram_codes
        ]
        scale = self.tokens[0] / self.tokens[1]
        target_entropy = self._entropies(
            block, counts[0], self.tokens[0], doc_ngram_counts, block.in_target, 1
        )
        background_entropy = self._entropies(
            block, counts[1], self.tokens[1], doc_ngram_counts, True, scale
        )
        columns = [
            block.doc_ids,
            block.lengths,
            target_entropy,
            background_entropy,
            target_entropy - background_entropy,
        ]
        return pa.table(to_record_batch(columns, _SCORE_SCHEMA))

    def _entropies(
        self,
        block: _Block,
        counts: np.ndarray,
        tokens: int,
        doc_ngram_counts: list[np.ndarray],
        in_training_set: np.ndarray | bool,
        scale: float,
    ) -> np.ndarray:
        """Compute each document's leave-one-out cross-entropy under one model."""
        n_outcomes = self.vocabulary_size + len([_BOUNDARY, _UNKNOWN])
        probability = 1 / n_outcomes
        prior_weight = n_outcomes
        context_counts = scale * (tokens - in_training_set * block.lengths[block.doc])
        for context_size, (indices, doc_counts) in enumerate(
            zip(block.ngram_at, doc_ngram_counts)
        ):
            ngram_counts = scale * (counts[indices] - in_training_set * doc_counts)
            probability = (ngram_counts + prior_weight * probability) / (
                context_counts + prior_weight
            )
            if context_size == 0:
                # Each document has one start and one end, so reuse the end marker's count.
                start_counts = ngram_counts[block.offsets[1:] - 1]
            context_counts = block.preceding(ngram_counts, start_counts)
            prior_weight = self.settings.prior_weight
        return (
            -np.add.reduceat(np.log2(probability), block.offsets[:-1]) / block.lengths
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(
        iter_text_chunks(batches, "text"), start=first_block_id
    ):
        words = split_words(pc.utf8_lower(chunk["text"]), split_punctuation=True)
        encoded_words = words.values.cast(pa.binary()).dictionary_encode()
        unique_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        # Sort by hash so each shard's words are contiguous, regardless of the shard count.
        sort_indices = np.argsort(_hash_words(unique_words), kind="stable")
        word_indices = np.argsort(sort_indices)[encoded_words.indices.to_numpy()]
        tokens = np.insert(word_indices + 1, words.offsets[1:], 0)
        lengths = np.diff(words.offsets) + 1
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
        target_counts = np.bincount(
            word_indices[in_target[offsets_to_parent_indices(words.offsets)]],
            minlength=len(sort_indices),
        )
        doc_fields = (
            chunk["doc_id"].to_pylist(),
            in_target,
            lengths,
            pack_numbers(tokens),
        )
        word_fields = (
            pack_words(unique_words[sort_indices]),
            pack_numbers(target_counts),
            len(sort_indices),
        )
        row = block_id, *doc_fields, *word_fields, lengths @ in_target, len(tokens)
        yield to_record_batch([[value] for value in row], _BLOCK_SCHEMA)


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, words), np.int64, len(words))


def _shard_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed_words, target_counts in zip(*batch.columns):
            words = unpack_words(packed_words)
            shard_ids, sizes = np.unique(
                _hash_words(words) * shards >> 32, return_counts=True
            )
            counts = encode_number_runs(
                unpack_numbers(target_counts, len(words)), sizes
            )
            block_ids = np.full(len(shard_ids), block_id.as_py())
            yield to_record_batch(
                [block_ids, shard_ids, sizes, encode_word_runs(words, sizes), counts],
                _WORD_SCHEMA,
            )


def _assign_word_ids(word_requests: pa.Table, min_count: int, shards: int) -> pa.Table:
    """Select a shard's vocabulary and assign IDs, interleaved across shards to keep them unique."""
    word_codes = factorize(decode_word_runs(word_requests, "words"))
    in_vocab = (
        np.bincount(word_codes, decode_number_runs(word_requests, "target"))
        >= min_count
    )
    vocab_ids = (
        _FIRST_WORD
        + word_requests["shard"][0].as_py()
        + shards * (np.cumsum(in_vocab) - 1)
    )
    packed_ids = encode_number_runs(
        np.where(in_vocab, vocab_ids, _UNKNOWN)[word_codes],
        word_requests["size"].to_numpy(),
    )
    header_columns = (word_requests[name].to_numpy() for name in _MESSAGE_FIELDS)
    return pa.table(
        to_record_batch(
            [*header_columns, packed_ids, np.full(len(word_requests), in_vocab.sum())],
            _WORD_ID_SCHEMA,
        )
    )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Sum a shard's counts and return the totals for the n-grams each block requested."""
    ngram_codes = factorize(decode_number_runs(requests, "keys"))
    columns = [requests[name].to_numpy() for name in _MESSAGE_FIELDS]
    for name in ("target", "background"):
        totals = np.bincount(ngram_codes, decode_number_runs(requests, name))
        columns.append(
            encode_number_runs(totals[ngram_codes], requests["size"].to_numpy())
        )
    return pa.table(to_record_batch(columns, _RESPONSE_SCHEMA))
