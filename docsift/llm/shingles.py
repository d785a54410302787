"""Word shingles of whole Arrow text columns, as 64-bit hashes.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``; the letters
A to Z count as a to z. All words of a batch are hashed at once: a word's hash
is the difference of two prefix sums of ``table[byte] * B**position``, moved
back to position zero, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer document is one slice of its own.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size - 1)`` modulo 2**64; sizes are rounded up so few tables are kept."""
    return _powers(base, 1 << max(size - 1, 1).bit_length())[:size]


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, UTF-8 bytes, row offsets) of about ``size`` bytes."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word of a slice; no word crosses a row's end."""
    is_word = IS_WORD[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], is_word[:-1]])
    after = np.concatenate([is_word[1:], [False]])
    return (np.flatnonzero(is_word & (first[:-1] | ~before)),
            np.flatnonzero(is_word & (first[1:] | ~after)) + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; ``values`` has a random number for each byte."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and each row's first word (with the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, BYTE_VALUES), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each row, and each row's first shingle (with the end).

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    total = out_bounds[-1]
    # Each shingle's first word: its row's first word plus its place in the row.
    start = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = length.astype(np.uint64)
    for place in range(size):
        have = length > place
        word = words[np.minimum(start + place, max(len(words) - 1, 0))] if len(words) else words
        out += np.where(have, word * PLACES[place], np.uint64(0))
    return mix(out), out_bounds


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for _, data, offsets in text_slices(column):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])
