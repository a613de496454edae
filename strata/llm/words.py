"""Words of Arrow text columns as arrays of hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  All work is done on the column's byte buffer, many
documents at a time, so there is no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LETTERS = _LOWER.copy()
_LETTERS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 0x20

# Odd multipliers, so that each has an inverse modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known
    return known[:n]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the run stands."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(base, -1, 1 << 64), len(values) + 1)[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of ``n_docs`` texts: for each, its document, byte range and hash."""

    n_docs: int
    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each document's first word, and at the end the number of words."""
        return np.searchsorted(self.doc, np.arange(self.n_docs + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; nulls are empty."""
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """The words of a text column; ``lower`` folds A-Z only, ``plain`` also takes ASCII signs as spaces."""
    data, at = text_bytes(column)
    if lower or plain:
        data = (_LETTERS if plain else _LOWER)[data]
    inside = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    doc = np.searchsorted(at, start, side="right") - 1
    return Words(len(column), data, doc, start, end, run_hashes(_BYTE_VALUE[data], start, end, _BYTE_BASE))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` words within one document."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return start, run_hashes(words.hash, start, start + size, WORD_BASE)


def document_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle, in document order.

    A document with fewer words than ``size`` has its whole sequence as one
    shingle; one without words has none.
    """
    start, found = shingle_hashes(words, size)
    first = words.first
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    doc = np.concatenate([words.doc[start], short])
    found = np.concatenate([found, run_hashes(words.hash, first[short], first[short + 1], WORD_BASE)])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new]


def cuts(column: pa.Array, most_rows: int | None = None, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) that hold about ``most`` text bytes or a single row each."""
    _, at = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        stop = min(stop, len(column), row + (most_rows or len(column)))
        yield row, stop
        row = stop


def slices(column: pa.Array, most_rows: int | None = None) -> Iterator[pa.Array]:
    """The column in parts, as ``cuts`` has them."""
    for row, stop in cuts(column, most_rows):
        yield column.slice(row, stop - row)
