"""Binary encoding of runs (contiguous sequences) of integers or words for shuffling.

Long runs are compressed. Runs get shorter as the number of receivers grows, and short runs do not
benefit from compression, so they are encoded and decoded in bulk as slices of one uncompressed
buffer. A run's size, which is at least 1 and known to both sender and receiver, sets its encoding.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riskmill.llm.batches import byte_view, from_bytes, from_lists, lengths_to_offsets

MIN_COMPRESSION_SIZE = 256

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes, least significant first, and compress them."""
    return _COMPRESSOR.compress(_low_bytes(numbers).T.tobytes())


def unpack_numbers(packed: pa.BinaryScalar, size: int) -> np.ndarray:
    """Decode ``size`` integers from the output of ``pack_numbers``."""
    numbers = np.zeros((size, 8), np.uint8)
    if planes := _DECOMPRESSOR.decompress(packed.as_py()):
        numbers[:, : len(planes) // size] = (
            np.frombuffer(planes, np.uint8).reshape(-1, size).T
        )
    return numbers.view("<i8").ravel()


def pack_words(words: np.ndarray) -> bytes:
    """Join and compress words, which must be byte strings without whitespace."""
    return _COMPRESSOR.compress(b" ".join(words))


def unpack_words(packed: pa.BinaryScalar) -> list[bytes]:
    """Decode the words from the output of ``pack_words``."""
    return _DECOMPRESSOR.decompress(packed.as_py()).split()


def encode_number_runs(numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode non-negative integers as runs of the given sizes."""
    byte_matrix = _low_bytes(numbers)
    offsets = lengths_to_offsets(sizes)
    uncompressed = from_bytes(
        byte_matrix.ravel(), offsets * byte_matrix.shape[1], pa.binary()
    )
    return _replace_long_runs(
        uncompressed,
        sizes,
        lambda i: pack_numbers(numbers[offsets[i] : offsets[i + 1]]),
    )


def decode_number_runs(messages: pa.Table, column: str) -> np.ndarray:
    """Decode and concatenate the integer runs in ``column``, using the ``size`` column."""
    runs = messages[column].combine_chunks()
    sizes = messages["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    is_short = sizes < MIN_COMPRESSION_SIZE
    numbers = np.zeros(offsets[-1], np.int64)
    for i in np.flatnonzero(~is_short):
        numbers[offsets[i] : offsets[i + 1]] = unpack_numbers(runs[i], sizes[i])
    if is_short.any():
        data, byte_offsets = byte_view(runs.filter(is_short))
        widths = np.repeat(np.diff(byte_offsets) // sizes[is_short], sizes[is_short])
        byte_matrix = np.zeros((len(widths), 8), np.uint8)
        byte_matrix[np.arange(8) < widths[:, None]] = data
        numbers[np.repeat(is_short, sizes)] = byte_matrix.view("<i8").ravel()
    return numbers


def encode_word_runs(words: list[bytes], sizes: np.ndarray) -> pa.Array:
    """Encode words, which must not contain whitespace, as runs of the given sizes."""
    uncompressed = pc.binary_join(
        from_lists(pa.array(words, pa.binary()), lengths_to_offsets(sizes)), b" "
    )
    return _replace_long_runs(
        uncompressed, sizes, lambda i: _COMPRESSOR.compress(uncompressed[i].as_py())
    )


def decode_word_runs(messages: pa.Table, column: str) -> pa.Array:
    """Decode and concatenate the word runs in ``column``, using the ``size`` column."""
    runs = messages[column].cast(pa.large_binary()).combine_chunks()
    sizes = messages["size"].to_numpy()
    uncompressed = _replace_long_runs(
        runs, sizes, lambda i: _DECOMPRESSOR.decompress(runs[i].as_py())
    )
    return pc.split_pattern(uncompressed, " ").flatten()


def _low_bytes(numbers: np.ndarray) -> np.ndarray:
    """Return one row of little-endian bytes per integer, truncated to the width of the largest."""
    width = -(-int(numbers.max(initial=0)).bit_length() // 8)
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width]


def _replace_long_runs(
    runs: pa.Array, sizes: np.ndarray, get_replacement: Callable[[int], bytes]
) -> pa.Array:
    is_long = sizes >= MIN_COMPRESSION_SIZE
    values = pa.array([get_replacement(i) for i in np.flatnonzero(is_long)], runs.type)
    return (
        pc.replace_with_mask(runs, pa.array(is_long), values) if len(values) else runs
    )
