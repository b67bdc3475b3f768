"""Arrays over a column of texts: bytes, words, word hashes and shingles, computed for many documents at once.

Operators that need more than built-in column functions read Arrow batches and work on whole batches with NumPy.
A text is its UTF-8 bytes; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_SEED = np.random.default_rng(20240229)
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
EXACT = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]  # A-Z count as a-z
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

WORD_BYTES = np.zeros(256, bool)  # digits, letters and every byte of a non-ASCII character
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
VISIBLE_BYTES = np.ones(256, bool)  # everything but a space and the controls tab to carriage return
VISIBLE_BYTES[[9, 10, 11, 12, 13, 32]] = False


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset at which each text starts (one more than there are texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or a single longer text."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def text_slices(column, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row, bytes, offsets)`` of consecutive slices of a string column."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, limit):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(direction: str, count: int) -> np.ndarray:
    if len(_powers[direction]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), _RADIX if direction == "up" else _RADIX_INVERSE, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction][:count]


class SpanHasher:
    """Hashes of any byte spans of one slice, each in constant time, from running polynomial sums."""

    def __init__(self, data: np.ndarray, table: np.ndarray = EXACT):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _power("up", len(data)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = int(starts.max(initial=0)) + 1
        return mix((self._sums[ends] - self._sums[starts]) * _power("down", size)[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Start and end of every maximal run of word bytes, and the index of each text's first word.

    Words never cross texts. The third array has one entry more than there are texts.
    """
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def row_of(first: np.ndarray) -> np.ndarray:
    """For each element of a grouped array, the row it belongs to (``first`` as from :func:`split_words`)."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words per text, sorted within the text, and each text's first entry.

    A text with fewer words, but some, has one shingle: its whole word sequence. A text without words has none.
    """
    counts = np.diff(first)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    values = np.zeros(len(hashes), np.uint64)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    left = np.repeat(counts, counts) - place
    for k in range(size):
        values += np.where(left > k, padded[k:k + len(hashes)] * weights[k], np.uint64(0))
    keep = (left >= size) | (place == 0)
    rows = np.repeat(np.arange(len(counts)), counts)[keep]
    values = mix(values[keep] + np.minimum(left[keep], size).astype(np.uint64))
    bounds = np.searchsorted(rows, np.arange(len(counts) + 1))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        values[begin:end].sort()
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return values[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))
