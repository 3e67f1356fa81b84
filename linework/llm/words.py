"""Vectorized words, word hashes and window hashes over whole Arrow columns of text.

Texts are handled as one UTF-8 buffer with document offsets, so cutting a
batch into words, hashing every word and hashing every run of ``n`` words are
a few numpy passes, without a Python loop over words. Hashes are 64-bit
polynomial hashes of random byte codes; equal words and equal runs always
get equal hashes, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 250_000

_rng = np.random.default_rng(0x5EED)
BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
#: The same codes with A-Z sharing those of a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for every pair, whatever its position."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(codes) + 1)[starts])


class Texts(NamedTuple):
    """UTF-8 bytes of several documents and the offsets between them."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of every word, and the word offsets of the documents."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """``(first row, end row, texts)`` of about ``limit`` bytes; a null counts as empty.

    A document is never cut: one longer than ``limit`` makes a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(texts: Texts, outside: np.ndarray = ASCII_SPACE) -> Words:
    """Maximal runs without the bytes marked in ``outside`` (ASCII white space), never across documents."""
    inside = ~outside[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, fold_case: bool = False) -> np.ndarray:
    return range_hashes((FOLDED_CODES if fold_case else BYTE_CODES)[texts.data], words.starts, words.ends)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` consecutive words that begin at each of ``starts``."""
    return range_hashes(hashes, starts, starts + n)


def run_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words of one document begin."""
    room = np.maximum(np.diff(offsets) - n + 1, 0)
    return np.arange(room.sum()) + np.repeat(offsets[:-1] - np.cumsum(room) + room, room)


def gather(offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the concatenated ranges ``offsets[k]:offsets[k + 1]``, and the end of each range there."""
    sizes = offsets[keys + 1] - offsets[keys]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[keys] - ends + sizes, sizes), ends


class HashIndex:
    """Numbers 64-bit keys in the order they come, looked up a whole array at a time."""

    def __init__(self, bits: int = 22):
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.values = np.full(1 << bits, -1, dtype=np.int32)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 where it is new."""
        slots = (keys >> self.shift).astype(np.int64)
        found = self.values[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            at = slots[open_]
            found[open_] = self.values[at]
            open_ = open_[(found[open_] >= 0) & (self.keys[at] != keys[open_])]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys from ``count`` on."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.count += len(keys)
        slots = (keys >> self.shift).astype(np.int64)
        while len(keys):
            free = self.values[slots] < 0
            self.values[slots[free]] = numbers[free]
            placed = self.values[slots] == numbers
            self.keys[slots[placed]] = keys[placed]
            keys, numbers, slots = keys[~placed], numbers[~placed], (slots[~placed] + 1) & self.mask
