"""Pack examples into training sequences under three simultaneous limits using vector bin packing.

Each piece of an example consumes tokens, one segment, and loss tokens. Sequences are filled with
the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the
buffered pieces that fit, select the one whose demand vector has the largest dot product with the
remaining capacity, both normalized by the limits. A sequence with unused loss capacity therefore
favors long responses, while one near its loss limit favors long prompts.

Each task packs its own partition from a bounded pool that is refilled after every sequence. No
shuffle is needed, and only the last sequences of a partition can be underfilled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit

from riskmill.llm.batches import (
    rows_to_batches,
    list_view,
    map_batches,
    iter_text_chunks,
    to_utf8_text,
)
from riskmill.llm.pieces import read_tokenizer
from riskmill.llm.token_ids import ID_TYPE, library_encoder, append_end_id
from riskmill.operators.skew import join_lookup
from riskmill.runtime import stage

MAX_POOL_PIECES = 1024

_CHUNK_BYTES = 2 << 20
_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens"], pa.int64()
    )
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
        "ids": pa.binary(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example's token ids. The last ``loss_tokens`` contribute to the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and a possibly empty remainder."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        length = min(len(self.ids), max_tokens, prompt_tokens + max_loss_tokens)
        n_loss = max(length - prompt_tokens, 0)
        # Copy so that a buffered piece does not keep the whole source array in memory.
        head = self._replace(loss_tokens=n_loss, ids=self.ids[:length].copy())
        return head, self._replace(
            start=self.start + length,
            loss_tokens=self.loss_tokens - n_loss,
            ids=self.ids[length:],
        )


def pack_instructions(
    examples: DataFrame,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    prompt_col: str = "prompt",
    response_col: str = "response",
) -> DataFrame:
    """Pack prompt-response pairs. Only the response and its trailing ``end_id`` are loss tokens.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``n_tokens``,
    ``loss_tokens``, ``ids`` (little-endian 32-bit integers, padded to the token limit with the end
    id) and ``segments``. Each segment records its example's key (``doc_id``) and token count
    (``doc_tokens``), its ``start`` in the example, its ``length``, its ``offset`` in the sequence,
    and its number of trailing ``loss_tokens``.

    An example is split only if it exceeds a limit by itself, and every token belongs to exactly one
    segment. Null text is treated as empty. Rows with null or duplicate keys are packed normally,
    and ties go to the first piece in the pool. Other columns are ignored, and empty input produces
    no sequences.
    """
    return _pack(
        examples,
        key,
        to_utf8_text(prompt_col),
        response_col,
        end_id,
        limits,
        None,
        tokenizer_path,
    )


def build_instruction_pairs(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``prompt`` and ``response`` for each assistant turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every
    assistant row produces one pair, including duplicates. The prompt is the previous turn's text:
    null if that turn is missing or a key is null, and the minimum text if that turn is duplicated.
    """
    valid_turns = turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    next_turn_key = expr("struct(conv_id, turn + 1L AS turn) AS place")
    prompts = stage(
        valid_turns.groupBy(next_turn_key).agg(F.min("text").alias("prompt"))
    )
    responses = turns.filter("role = 'assistant'").selectExpr(
        "struct(conv_id, bigint(turn) AS turn) AS place", "text AS response"
    )
    return join_lookup(responses, prompts, "place").select(
        "place.*", "prompt", "response"
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = 16,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack plain texts like ``pack_instructions``, with every token contributing to the loss.

    If no piece fits a gap of more than ``max_padding`` tokens, one is split to fill it.
    """
    return _pack(
        docs, key, lit(""), text_col, end_id, limits, max_padding, tokenizer_path
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``ids`` and their CRC-32."""
    id_bytes = ID_TYPE.itemsize
    segment_ids = expr(f"substring(ids, {id_bytes} * offset + 1, {id_bytes} * length)")
    checksum = crc32("ids").alias("ids_crc32")
    return (
        sequences.selectExpr("sequence_id", "ids", "inline(segments)")
        .withColumn("ids", segment_ids)
        .select(
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def fill_sequences(
    examples: Iterator[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Bin-pack a stream of whole examples, yielding the pieces of each sequence."""
    pieces = _split_to_limits(examples, limits)
    pool = _PiecePool(limits)
    while pool.top_up(pieces):
        sequence, remaining = [], pool.capacity
        while remaining[0] and (piece := pool.take_best(remaining)):
            sequence.append(piece)
            remaining = remaining - _needs(piece)
        must_fill = (
            max_padding is not None and remaining[0] > max_padding and remaining.all()
        )
        if must_fill and (piece := pool.take_best(pool.capacity)):
            head, remainder = piece.cut(int(remaining[0]), int(remaining[2]))
            sequence.append(head)
            pool.add(remainder)
        yield sequence


class _PiecePool:
    """Bounded buffer of pieces to pack, with their demand vectors stored as matrix columns."""

    def __init__(self, limits: SequenceLimits) -> None:
        self.capacity = np.array(astuple(limits), float)
        self._scale = self.capacity**-2
        self._never_fits = limits.tokens + 1
        self._needs = np.full((3, MAX_POOL_PIECES), self._never_fits, float)
        self._pieces: dict[int, Piece] = {}
        self._free = list(reversed(range(MAX_POOL_PIECES)))

    def top_up(self, pieces: Iterator[Piece]) -> bool:
        """Fill the free slots and return whether the pool is non-empty."""
        for piece in islice(pieces, len(self._free)):
            self.add(piece)
        return bool(self._pieces)

    def add(self, piece: Piece) -> None:
        slot = self._free.pop()
        self._pieces[slot], self._needs[:, slot] = piece, _needs(piece)

    def take_best(self, remaining: np.ndarray) -> Piece | None:
        """Pop the piece with the largest dot product among those that fit, or return None."""
        fits = (self._needs <= remaining[:, None]).all(axis=0)
        slot = int(((remaining * self._scale) @ self._needs * fits).argmax())
        if not fits[slot]:
            return None
        self._needs[0, slot] = self._never_fits
        self._free.append(slot)
        return self._pieces.pop(slot)


def _needs(piece: Piece) -> tuple[int, int, int]:
    return len(piece.ids), 1, piece.loss_tokens


def _split_to_limits(
    examples: Iterator[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield piece


def _pack(
    df: DataFrame,
    key: str,
    prompt_expr: Column,
    response_col: str,
    end_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
    tokenizer_path: str | None,
) -> DataFrame:
    tokenize = partial(_tokenize_examples, read_tokenizer(tokenizer_path), end_id)
    sequence_bytes = limits.tokens * ID_TYPE.itemsize

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(tokenize(batches), limits, max_padding)
        indexed = enumerate(sequences, start=TaskContext.get().partitionId() << 32)
        rows = (
            _build_sequence_row(*sequence, limits.tokens, end_id)
            for sequence in indexed
        )
        return rows_to_batches(rows, _SEQUENCE_SCHEMA, lambda row: sequence_bytes)

    texts = df.select(col(key).cast("long"), prompt_expr, to_utf8_text(response_col))
    return map_batches(
        texts.toDF("doc_id", "prompt", "response"), pack_partition, _SEQUENCE_SCHEMA
    )


def _tokenize_examples(
    tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    encode = None
    for chunk in iter_text_chunks(
        batches, "prompt", "response", chunk_bytes=_CHUNK_BYTES
    ):
        encode = encode or library_encoder(tokenizer_json)
        prompts = _split_by_offsets(*list_view(encode(chunk["prompt"])))
        responses = _split_by_offsets(*append_end_id(encode(chunk["response"]), end_id))
        for doc_id, prompt, response in zip(
            chunk["doc_id"].to_pylist(), prompts, responses
        ):
            ids = np.concatenate([prompt.astype(ID_TYPE), response])
            yield Piece(doc_id, 0, len(ids), len(response), ids)


def _split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        ids[start:stop] for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], length: int, pad_id: int
) -> tuple:
    ids = np.full(length, pad_id, ID_TYPE)
    segments = []
    offset = 0
    for doc_id, start, doc_tokens, loss_tokens, piece_ids in pieces:
        ids[offset : offset + len(piece_ids)] = piece_ids
        segments.append(
            (doc_id, start, len(piece_ids), doc_tokens, offset, loss_tokens)
        )
        offset += len(piece_ids)
    return (
        sequence_id,
        offset,
        sum(piece.loss_tokens for piece in pieces),
        ids.tobytes(),
        segments,
    )
