"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id mixes three predictions: the frequencies of all ids so far (order 0),
the id that tends to follow the last one (order 1), and the id that tends to follow the last two
(order 2). The mixing weights are learned from the hit rate of predictions with the same confidence.
Each block starts with a fresh model, so it can be decoded independently.

Arithmetic coding is sequential. To vectorize it, a block is split into lanes of consecutive ids
that advance in lockstep. Each lane has its own coder state, and all share one model. All arithmetic
is exact, so decoding is deterministic across machines.
"""

import struct
import zlib

import numpy as np

from riskmill.llm.batches import lengths_to_offsets

ID_LIMIT = 1 << 20
IDS_PER_LANE = 512

_WORD_BITS = 32
_MIN_RANGE = 1 << 30
_WEIGHT_BITS = 9
_HASHED_CONTEXTS = 1 << 19
_HASH_MULTIPLIER = 0x1E3779B1
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_STEPS_PER_REFRESH = 32

# Id count, distinct id count, and the size of the deflated tables that follow.
_HEADER = struct.Struct("<QII")


def compress(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each below ``ID_LIMIT``."""
    if ids.max() >= ID_LIMIT:
        raise ValueError(f"Token ids must be below {ID_LIMIT}")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    lanes, steps = _lane_shape(len(ids))
    symbols = np.zeros(lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    words, word_counts = _encode(symbols.reshape(lanes, steps).T.copy(), len(alphabet))
    tables = np.concatenate([np.diff(alphabet, prepend=0), word_counts]).astype("<u4")
    deflated = zlib.compress(tables.tobytes())
    return (
        _HEADER.pack(len(ids), len(alphabet), len(deflated))
        + deflated
        + words.tobytes()
    )


def decompress(compressed: bytes) -> np.ndarray:
    """Decode the output of ``compress`` back into token ids."""
    n_ids, n_symbols, table_bytes = _HEADER.unpack_from(compressed)
    words_start = _HEADER.size + table_bytes
    tables = np.frombuffer(
        zlib.decompress(compressed[_HEADER.size : words_start]), "<u4"
    )
    alphabet = np.cumsum(tables[:n_symbols], dtype="<u4")
    words = np.frombuffer(compressed, "<u4", offset=words_start).astype(np.int64)
    symbols = _decode(words, tables[n_symbols:], _lane_shape(n_ids)[1], n_symbols)
    return alphabet[symbols.T.ravel()[:n_ids]]


class _MixtureModel:
    """Next-symbol distribution for each lane, as intervals that partition ``[0, 2**bits)``.

    A symbol's interval size is its order-0 frequency times the order-0 weight, plus the full mass
    of each higher order that predicts it. For every order-1 or order-2 context, one table stores
    the most frequent recent successor and a confidence counter. Prediction arrays have one row per
    order. They are 32 bits wide and use sign masks for selection, which is fastest in NumPy.
    """

    def __init__(self, n_symbols: int, lanes: int) -> None:
        self._frequency_bits = min(max(n_symbols.bit_length() + 3, 16), 21)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Counts per state (both confidences, agreement): no hit, order-1 hit only, order-2 hit.
        states = np.ndindex(_MAX_CONFIDENCE + 1, _MAX_CONFIDENCE + 1, 2)
        self._outcomes = np.array(
            [(8, 1 + conf1**2, 1 + conf2**2) for conf1, conf2, _ in states]
        )
        self._followers = np.zeros(_HASHED_CONTEXTS + n_symbols, np.int32)
        self._contexts = np.zeros((2, lanes), np.intp)
        self._last = np.zeros(lanes, np.int32)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict_after(self._last)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point."""
        mass_starts = self._weight * _look_up(self._starts, self._guesses)
        second_is_lower = _sign_mask(self._guesses[1] - self._guesses[0])
        mass_starts[0] += self._masses[1] & second_is_lower
        mass_starts[1] += self._masses[0] & ~second_is_lower
        offsets = points - mass_starts
        mass1, mass2 = np.minimum(offsets & ~_sign_mask(offsets), self._masses)
        return _look_up(
            self._symbol_of, ((points - mass1 - mass2) / self._weight).astype(np.intp)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's current interval start and size, then update the model."""
        deltas = self._guesses - symbols
        is_lower = _sign_mask(deltas)
        hits = _sign_mask(deltas - 1) ^ is_lower
        lower_mass = self._masses & is_lower
        hit_mass = self._masses & hits
        start, frequency = _look_up(self._intervals, symbols).T
        starts = self._weight * start + lower_mass[0] + lower_mass[1]
        sizes = self._weight * frequency + hit_mass[0] + hit_mass[1]
        self._learn(symbols, hits)
        self._predict_after(symbols)
        return starts, sizes

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit, decrement on a miss; replace a prediction on underflow."""
        confidence = self._confidences - 1 - 2 * hits
        underflow = _sign_mask(confidence)
        retained = self._guesses << _CONFIDENCE_BITS | confidence - (
            confidence >> _CONFIDENCE_BITS
        )
        entries = retained & ~underflow | symbols << _CONFIDENCE_BITS & underflow
        self._followers[self._contexts.ravel()] = entries.ravel()
        self._unlearned.append(
            (symbols, 3 * self._situation - (hits[0] | hits[1]) - hits[1])
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()

    def _predict_after(self, symbols: np.ndarray) -> None:
        self._contexts[0] = symbols + _HASHED_CONTEXTS
        self._contexts[1] = (
            self._last * _HASH_MULTIPLIER + symbols & _HASHED_CONTEXTS - 1
        )
        self._last = symbols
        entries = _look_up(self._followers, self._contexts)
        self._guesses, self._confidences = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        confidences = self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        self._situation = 2 * confidences + (self._guesses[0] == self._guesses[1])
        weights = _look_up(self._guess_weights, self._situation).T.copy()
        self._weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << self._frequency_bits

    def _refresh(self) -> None:
        """Apply pending count updates and rebuild the order-0 intervals and mixing weights."""
        if self._unlearned:
            symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unlearned = []
        (frequencies,) = _normalize_counts(
            self._counts[None], 1 << self._frequency_bits
        )
        self._starts = np.cumsum(frequencies, dtype=np.int32) - frequencies
        self._intervals = np.column_stack([self._starts, frequencies])
        self._symbol_of = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._guess_weights = _normalize_counts(self._outcomes, 1 << _WEIGHT_BITS)[
            :, 1:
        ].copy()


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``. Indices are always valid; wrapping is cheaper than bounds checks."""
    return table.take(indices, axis=0, mode="wrap")


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask with all bits set where a 32-bit value is negative, and zero elsewhere."""
    return values >> 31


def _encode(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their concatenated words and the word count per lane."""
    steps, lanes = symbols.shape
    model = _MixtureModel(n_symbols, lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, 1 << _WORD_BITS)
    digits = np.zeros((steps + 1) * lanes, np.int64)
    cursor = np.arange(lanes)
    for row in symbols:
        starts, sizes = model.advance(row)
        scale = width >> model.bits
        low += scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        digits[cursor[renorm_lanes]] = low[renorm_lanes]
        cursor[renorm_lanes] += lanes
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _WORD_BITS
    digits[cursor] = low

    word_counts = cursor // lanes + 1
    digits_by_lane = digits.reshape(-1, lanes)[: word_counts.max()].T
    words = digits_by_lane[np.arange(word_counts.max()) < word_counts[:, None]]
    # Propagate carries. They never cross lanes, since a lane's code is below its initial range.
    while (carries := words >> _WORD_BITS).any():
        words -= carries << _WORD_BITS
        words[:-1] += carries[1:]
    return words.astype("<u4"), word_counts


def _decode(
    words: np.ndarray, word_counts: np.ndarray, steps: int, n_symbols: int
) -> np.ndarray:
    lanes = len(word_counts)
    model = _MixtureModel(n_symbols, lanes)
    cursor = lengths_to_offsets(word_counts)[:-1]
    code = words[cursor]
    width = np.full(lanes, 1 << _WORD_BITS)
    symbols = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        scale = width >> model.bits
        symbols[step] = decoded = model.symbols_at((code // scale).astype(np.int32))
        starts, sizes = model.advance(decoded)
        code -= scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        cursor[renorm_lanes] = next_cursor = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[next_cursor]
        width[renorm_lanes] <<= _WORD_BITS
    return symbols


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the lane and step counts. The last lane is padded with symbol 0."""
    lanes = -(-n_ids // IDS_PER_LANE)
    return lanes, -(-n_ids // lanes)


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale each row of counts to positive integers that sum to ``total``."""
    scaled = 1 + counts * (total - counts.shape[1]) // counts.sum(axis=1, keepdims=True)
    scaled[np.arange(len(counts)), counts.argmax(axis=1)] += total - scaled.sum(axis=1)
    return scaled.astype(np.int32)
