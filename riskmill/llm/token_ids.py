"""Encode text to token ids with the tokenizers library, for the packing and storage operators."""

import json
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from riskmill.llm.batches import byte_view, from_lists, list_view, lengths_to_offsets
from riskmill.llm.pieces import PieceEncoder, byte_alphabet, is_plain_byte_level

# Token id columns store raw bytes of this dtype, which trainers can map without conversion.
ID_TYPE = np.dtype("<u4")

# This byte never occurs in UTF-8, so it is a safe piece delimiter. The byte alphabet maps it to itself.
_SEPARATOR = 0xFF
_PIECES_PER_INPUT = 64


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to ids, without special tokens, truncation or padding.

    Supports any tokenizer. Plain byte-level tokenizers encode each distinct piece only once, which
    gives the same ids several times faster. Each worker caches its encoder across tasks.
    """
    definition = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if is_plain_byte_level(definition) and not _has_separator_merges(
        definition["model"]["vocab"]
    ):
        return PieceEncoder(
            definition, partial(_encode_pieces, Tokenizer(tokenizer.model))
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_encode_texts, tokenizer)


def append_end_id(id_lists: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list and return the flattened ids and updated offsets."""
    ids, offsets = list_view(id_lists)
    return np.insert(ids.astype(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return from_lists(
        _flatten_ids(encodings), lengths_to_offsets([len(enc) for enc in encodings])
    )


def _encode_pieces(bare_model: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    """Encode pieces in groups, since per-input overhead exceeds the cost of a short piece."""
    data, offsets = byte_view(pieces)
    mapped_text = str(
        byte_alphabet()[np.insert(data, offsets[1:], _SEPARATOR)], "utf-16-le"
    )
    group_starts = (offsets + np.arange(len(offsets)))[::_PIECES_PER_INPUT].tolist()
    inputs = (
        mapped_text[start:stop]
        for start, stop in pairwise([*group_starts, len(mapped_text)])
    )
    ids = _flatten_ids(bare_model.encode_batch_fast([group])[0] for group in inputs)
    is_separator = ids == bare_model.token_to_id(chr(_SEPARATOR))
    ends = np.flatnonzero(is_separator) - np.arange(len(pieces))
    return from_lists(ids[~is_separator], np.append(0, ends))


def _has_separator_merges(vocabulary: Iterable[str]) -> bool:
    return "".join(vocabulary).count(chr(_SEPARATOR)) > 1


def _flatten_ids(encodings: Iterable[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
