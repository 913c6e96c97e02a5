"""Byte-level BPE encoding and decoding, with merges driven by a pair occurrence index.

Instead of merging word by word, each task concatenates its partition's unseen pieces, one chunk at
a time, and indexes the positions of every mergeable pair. It then processes the ranks present in
ascending order, merging all occurrences of a rank at once and indexing the resulting pairs. Neither
encoding nor decoding requires a shuffle, and only the tokenizer file is sent to tasks.
"""

import heapq
import json
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from riskmill.llm.batches import (
    ChunkFunction,
    byte_view,
    from_lists,
    lengths_to_offsets,
    to_utf8_text,
    with_computed_columns,
)
from riskmill.llm.pieces import (
    PieceEncoder,
    byte_alphabet,
    is_plain_byte_level,
    read_tokenizer,
    token_bytes,
)

# Sentinel for positions removed by a merge or outside the bounds of a piece.
_NO_SYMBOL = 2**31 - 1


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Encode each full text as token ids in ``output``, replacing any column with that name.

    Null or empty text yields no ids. Added tokens in the text map to their own ids, and none are
    appended. Rows are encoded independently, so duplicates are kept and empty input stays empty.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_path)

    def init_task() -> ChunkFunction:
        config = json.loads(tokenizer_json)
        encoder = PieceEncoder(config, MergeRules(config).merge)
        return lambda texts: [encoder(texts)]

    schema = pa.schema({output: pa.list_(pa.int32())})
    return with_computed_columns(docs, to_utf8_text(text), schema, init_task)


def decode(
    df: DataFrame,
    tokenizer_path: str | None = None,
    ids: str = "ids",
    output: str = "text",
) -> DataFrame:
    """Decode each token id array as text in ``output``, replacing any column with that name.

    Added tokens are decoded to their strings. Null and unknown ids are skipped, a null array yields
    an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_json = _read_supported_tokenizer(tokenizer_path)

    def init_task() -> ChunkFunction:
        tokens = pa.array([*token_bytes(json.loads(tokenizer_json)), b""])
        return lambda id_lists: [_decode_ids(id_lists, tokens)]

    input_col = coalesce(col(ids).try_cast("array<int>"), array().cast("array<int>"))
    return with_computed_columns(
        df, input_col, pa.schema({output: pa.string()}), init_task
    )


class MergeRules:
    """A tokenizer's BPE merge rules, stored as arrays for vectorized lookup."""

    def __init__(self, config: Mapping) -> None:
        vocabulary = config["model"]["vocab"]
        self.by_rank = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in _parse_merges(config)
        ]
        keys = np.array(
            [left << 32 | right for left, right, _ in self.by_rank], np.int64
        )
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._byte_ids = np.array(
            [vocabulary[chr(code_point)] for code_point in byte_alphabet()]
        )

    def ranks_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the merge ranks of those pairs."""
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[indices] == keys
        return is_mergeable, self._ranks[indices[is_mergeable]]

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply the merge rules and return the token ids for each piece."""
        data, offsets = byte_view(pieces)
        index = PairIndex(self, self._byte_ids[data], offsets)
        for rank in index.active_ranks():
            index.apply(rank)
        token_positions = np.flatnonzero(index.symbols != _NO_SYMBOL)
        ids = index.symbols[token_positions].astype(np.int32)
        return from_lists(ids, np.searchsorted(token_positions, offsets))


class PairIndex:
    """An index from merge rank to pair positions, over one linked list of symbols per piece.

    Entries invalidated by a merge are removed lazily: they are filtered out when their rank is
    processed.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        end = len(symbols)
        self.symbols = np.append(symbols, _NO_SYMBOL)
        self._next = np.minimum(np.arange(1, end + 2), end)
        self._next[offsets[1:] - 1] = end
        self._previous = np.arange(-1, end)
        self._previous[offsets[:-1]] = end
        self._rules = rules
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(end))

    def active_ranks(self) -> Iterator[int]:
        """Pop and yield the lowest pending rank until the heap is empty."""
        while self._active:
            yield heapq.heappop(self._active)

    def apply(self, rank: int) -> None:
        """Merge every occurrence of the pair at ``rank`` and index the new adjacent pairs."""
        left, right, merged = self._rules.by_rank[rank]
        pos = np.concatenate(self._positions.pop(rank))
        pos = pos[
            (self.symbols[pos] == left) & (self.symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.unique(pos))
        right_pos = self._next[pos]
        next_pos = self._next[right_pos]
        self.symbols[pos], self.symbols[right_pos] = merged, _NO_SYMBOL
        self._next[pos], self._previous[next_pos] = next_pos, pos
        self._file(np.concatenate([self._previous[pos], pos]))

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(pos))
        is_run_start = np.append(True, self._next[pos[:-1]] != pos[1:])
        return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def _file(self, pos: np.ndarray) -> None:
        is_mergeable, ranks = self._rules.ranks_of(
            self.symbols[pos], self.symbols[self._next[pos]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        pos = pos[is_mergeable][order]
        ranks = ranks[order]
        boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, stop in pairwise([0, *boundaries, len(pos)]):
            rank = int(ranks[start])
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(pos[start:stop])


def _read_supported_tokenizer(path: str | None) -> str:
    tokenizer_json = read_tokenizer(path)
    config = json.loads(tokenizer_json)
    if not is_plain_byte_level(config):
        raise ValueError(
            "Only byte-level BPE without normalizer or word affixes is supported"
        )
    pairs = _parse_merges(config)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    ):
        raise ValueError("A merge comes before one that makes its parts")
    return tokenizer_json


def _parse_merges(config: Mapping) -> list[list[str]]:
    merges = config["model"]["merges"]
    return [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]


def _decode_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> list[str]:
    """Decode token id lists. The last entry in ``tokens`` is empty and is used for unknown ids."""
    unknown_id = len(tokens) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy().astype(np.uint32)
    data, token_offsets = byte_view(tokens.take(np.minimum(ids, unknown_id)))
    text_offsets = token_offsets[
        lengths_to_offsets(id_lists.value_lengths().to_numpy())
    ].tolist()
    return [
        str(data[start:stop], "utf-8", "replace")
        for start, stop in pairwise(text_offsets)
    ]
