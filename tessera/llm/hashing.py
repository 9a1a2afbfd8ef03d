"""Hashes of words and word windows for whole columns of text at once.

Texts arrive in Arrow batches whose characters lie in one buffer, so numpy finds the words of
thousands of texts and hashes them in a few passes over the bytes. A word's hash is a
polynomial in its bytes and a window's one in its words, both taken modulo 2**64 as
differences of running sums. Sequences are told apart by 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled alone. Each byte takes over 50 bytes of
# working memory, which a Python worker keeps for its later tasks.
CHUNK_BYTES = 1 << 18

_WORD_BASE = 0x9E3779B97F4A7C13
_WINDOW_BASE = 0xD1342543DE82EF9B
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_STOP = np.zeros(256, dtype=bool)
_IS_STOP[[ord(c) for c in ".,;:!?"]] = True
_IS_PLAIN = np.zeros(256, dtype=bool)
_IS_PLAIN[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        values = np.full(size, b, dtype=np.uint64)
        values[0] = 1
        out.append(np.multiply.accumulate(values))
    return out[0], out[1]


def _room(n: int) -> int:
    return max(CHUNK_BYTES, 1 << int(n).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of neighbouring rows: their hashes, and where each row's words begin.

    Row ``first_row + i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    # The bytes, and where each word lies in them.
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word, counted from ``first_row``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words within one row."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        power, inverse = _powers(_WINDOW_BASE, _room(len(self.hashes)))
        sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * power[: len(self.hashes)], out=sums[1:])
        rows = self.rows
        starts = np.flatnonzero(rows[:n] == rows[length - 1 :])
        return starts, mixed((sums[starts + length] - sums[starts]) * inverse[starts] + np.uint64(length))


def _hash_words(data: np.ndarray, limits: np.ndarray, first_row: int, lower: bool, stops: bool) -> Words:
    """``limits`` holds the bounds of the rows in ``data``."""
    base = limits[0]
    data, limits = data[base : limits[-1]], limits - base
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(first_row, np.zeros(0, dtype=np.uint64), np.zeros(len(limits), dtype=np.int64), data, none, none)
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[limits] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    if stops:
        apart = ends[1:] & ~begins[1:] & _IS_STOP[data[1:]] & _IS_PLAIN[data[:-1]]
        begins[1:] |= apart
        ends[:-1] |= apart
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(_WORD_BASE, _room(len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[: len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
    return Words(first_row, hashes, np.searchsorted(starts, limits), data, starts, stops)


def hashed_words(texts: pa.Array, lower: bool = False, stops: bool = False) -> Iterator[Words]:
    """Split ``texts`` into words and hash them, a bounded number of bytes at a time.

    Null texts have no words. With ``lower`` the letters A to Z count as a to z. With ``stops``
    a comma, stop or the like that closes a word of plain letters or digits is a word of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(limits, limits[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield _hash_words(data, limits[row : end + 1], row, lower, stops)
        row = end
