"""Pre-tokenization for byte-level BPE: split texts into pieces that are merged independently.

A piece (pre-token) is a run of letters, digits or other symbols with an optional leading space, a
run of whitespace, an English contraction or an added token. Most pieces in a corpus are duplicates,
so the encoder merges each piece once and caches the result.
"""

import os
import re
from collections.abc import Callable, Mapping
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from riskmill.llm.batches import byte_view, from_bytes, from_lists, translate_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_PIECES = 600_000

# Contraction suffixes (after the apostrophe) that byte-level tokenizers split off.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON text, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def is_plain_byte_level(config: Mapping) -> bool:
    """Return whether a tokenizer uses only standard byte-level pre-tokenization and BPE merges."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, model_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )


def byte_alphabet() -> np.ndarray:
    """Return the code point that represents each byte in a byte-level vocabulary.

    Visible Latin-1 bytes map to themselves, and the rest are numbered from U+0100.
    """
    code_points = np.arange(256, dtype="<u2")
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    code_points[remapped] = 0x100 + np.arange(len(remapped))
    return code_points


def token_bytes(config: Mapping) -> list[bytes]:
    """Return the raw bytes of each token of a byte-level tokenizer, indexed by id."""
    byte_decoder = {
        code_point: byte for byte, code_point in enumerate(byte_alphabet().tolist())
    }
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


class PieceEncoder:
    """Encodes texts as token ids, caching the merge function's result for each distinct piece."""

    def __init__(
        self, config: Mapping, merge: Callable[[pa.Array], pa.ListArray]
    ) -> None:
        self._added = {
            token["content"]: [token["id"]] for token in config["added_tokens"]
        }
        self._splitter = _PreTokenizer(list(self._added))
        self._merge = merge
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self._ids) > REMEMBERED_PIECES:
            self._forget()
        pieces, text_offsets = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return from_lists(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        keys = distinct_pieces.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            indices[misses] = len(self._ids) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._merge(distinct_pieces.take(misses))]
            )
            self._places.update(zip(keys[misses], indices[misses].tolist()))
        return self._ids.take(indices)

    def _forget(self) -> None:
        """Reset the cache to just the added tokens, which are never merged."""
        self._places = {token: index for index, token in enumerate(self._added)}
        self._ids = pa.array(list(self._added.values()), pa.list_(pa.int32()))


class _PreTokenizer:
    """Finds all piece boundaries in a chunk using vectorized operations on its bytes."""

    def __init__(self, added_tokens: list[str]) -> None:
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self._kind_of = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn_kinds(np.arange(0x80))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pieces and each text's offset into it."""
        data, text_offsets = byte_view(texts)
        added_spans = self._added_spans(data, text_offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = True
        for start, stop in added_spans:
            hard_boundaries[[start, stop]] = True

        char_classes = self._kinds(data)
        is_start = hard_boundaries.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_last_whitespace(is_start, data, char_classes == _SPACE, hard_boundaries)
        _split_contractions(is_start, data, hard_boundaries)
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        offsets = np.flatnonzero(is_start)
        return from_bytes(data, offsets, pa.string()), np.searchsorted(
            offsets, text_offsets
        )

    def _added_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._added is None:
            return []
        buffer = memoryview(data)
        spans = pairwise(text_offsets.tolist())
        return [
            match.span()
            for span in spans
            for match in self._added.finditer(buffer, *span)
        ]

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = translate_bytes(data, self._kind_of[:256])
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(code_points)
        char_classes[non_ascii] = self._kind_of[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        # Unicode versions differ, so probe the tokenizers library for each character's class.
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        for code in np.unique(
            code_points[self._kind_of[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                kind
                for char, kind in probes.items()
                if len(split(char + chr(code))) == 1
            )
            self._kind_of[code] = next(matches, _SPACE)


def _split_last_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
    hard_boundaries: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach it to the word if a space."""
    positions = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    last_bytes = data[positions]
    is_start[positions + 1] = last_bytes != 0x20
    continuations = np.flatnonzero(last_bytes >= 0x80)
    while len(continuations):
        positions[continuations] -= 1
        continuations = continuations[data[positions[continuations]] < 0xC0]
    is_start[positions] = True


def _split_contractions(
    is_start: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
