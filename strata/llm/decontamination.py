"""Benchmark items that occur in documents, found by SimHash windows.

Every benchmark item has a 64-bit SimHash of its words.  In documents, windows
as long as an item get theirs, and a multi-index over ``RADIUS + 1`` blocks of
bits finds all items within ``RADIUS`` bits: two fingerprints that differ in at
most ``RADIUS`` bits agree in at least one block.  A candidate counts when the
weighted Jaccard similarity of the word shingles of window and item, with their
repeats, reaches the threshold.

Only windows with enough shingles that occur in the benchmark at all are
fingerprinted; any other is below the threshold whatever its fingerprint.
Words are compared without case (A-Z) and ASCII punctuation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import shingle_hashes, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
PART_BYTES = 4 << 20  # benchmark text that one pass over a document looks for
_BLOCKS = np.array_split(np.arange(64, dtype=np.uint64), RADIUS + 1)
_SIEVE_BITS = 20


@dataclass
class Items:
    """Benchmark items by length in words, with what is needed to find them."""

    ids: list
    shingles: list[tuple[np.ndarray, np.ndarray]]  # distinct hashes and counts of each item
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # places in ids, fingerprints
    known: np.ndarray  # all shingles, sorted
    sieve: np.ndarray  # whether any shingle starts with these bits


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 for each bit of the word hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _fingerprints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.packbits(sums[end] > sums[start], axis=1).view(np.uint64).ravel()


def index_items(ids: list, texts: list[str | None]) -> Items:
    """Items with fewer than ``SHINGLE`` words, which any prose may hold, are left out."""
    words = split_words(pa.array(texts, pa.string()), plain=True)
    first, (start, found) = words.first, shingle_hashes(words, SHINGLE)
    of, sums = words.doc[start], _bits(words.hash)
    prints = _fingerprints(sums, first[:-1], first[1:])
    lengths = defaultdict(list)
    for item, length in enumerate(np.diff(first)):
        if length >= SHINGLE:
            lengths[int(length)].append(item)
    sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
    sieve[found >> np.uint64(64 - _SIEVE_BITS)] = True
    bounds = np.searchsorted(of, np.arange(len(ids) + 1))
    return Items(
        ids,
        [np.unique(found[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])],
        {n: (np.array(items), prints[items]) for n, items in lengths.items()},
        np.unique(found),
        sieve,
    )


def within_radius(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item) of fingerprints that differ in at most ``RADIUS`` bits."""
    pairs = []
    for block in _BLOCKS:
        cut = lambda prints: (prints >> block[0]) & np.uint64((1 << len(block)) - 1)
        in_window, in_item = cut(windows), cut(items)
        for value in np.unique(in_item):
            a, b = np.flatnonzero(in_window == value), np.flatnonzero(in_item == value)
            a, b = np.repeat(a, len(b)), np.tile(b, len(a))
            near = np.bitwise_count(windows[a] ^ items[b]) <= RADIUS
            pairs.append(a[near] * len(items) + b[near])
    both = np.unique(np.concatenate(pairs))
    return both // len(items), both % len(items)


def _likeness(window: np.ndarray, item: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of the window's shingles and the item's."""
    keys, counts = item
    found, times = np.unique(window, return_counts=True)
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    shared = int(np.minimum(times, counts[at])[keys[at] == found].sum())
    return shared / (len(window) + int(counts.sum()) - shared)


def find_items(column: pa.Array, items: Items) -> list[list[dict]]:
    """For each text the items that it holds, each at its most similar window."""
    best: list[dict] = [{} for _ in range(len(column))]
    words = split_words(column, plain=True)
    start, found = shingle_hashes(words, SHINGLE)
    likely = np.flatnonzero(items.sieve[found >> np.uint64(64 - _SIEVE_BITS)])
    likely = likely[np.isin(found[likely], items.known)]
    if not len(likely):
        return [[] for _ in best]
    # Only documents with such shingles are looked at further.
    held = np.flatnonzero(np.isin(words.doc, words.doc[start[likely]]))
    doc, hashes, first = words.doc[held], words.hash[held], words.first
    shingle = np.zeros(len(words.doc), np.uint64)
    shingle[start] = found
    known = np.zeros(len(words.doc), np.int64)
    known[start[likely]] = 1
    shingle, known = shingle[held], np.append(0, np.cumsum(known[held]))
    sums = _bits(hashes)
    for length, (places, prints) in items.by_length.items():
        at = np.arange(max(0, len(doc) - length + 1))
        enough = math.ceil(SIMILARITY * (length - SHINGLE + 1) - 1e-9)
        at = at[(known[at + length - SHINGLE + 1] - known[at] >= enough) & (doc[at] == doc[at + length - 1])]
        if not len(at):
            continue
        for window, item in zip(*within_radius(_fingerprints(sums, at, at + length), prints)):
            begin, place = int(at[window]), int(places[item])
            likeness = _likeness(shingle[begin : begin + length - SHINGLE + 1], items.shingles[place])
            seen = best[doc[begin]]
            if likeness >= SIMILARITY and likeness > seen.get(place, {"similarity": 0})["similarity"]:
                word = int(held[begin] - first[doc[begin]])
                seen[place] = {"item_id": items.ids[place], "first_word": word, "n_words": length, "similarity": likeness}
    return [list(found.values()) for found in best]


def benchmark_items(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """Array of the benchmark items that each text holds: ``item_id`` (long),
    ``first_word``, ``n_words`` and ``similarity``.

    A null or empty text holds none; null items and those with fewer than
    ``SHINGLE`` words match nothing; repeated items are each reported.  The
    benchmark is looked for in parts of about ``PART_BYTES``, all in one pass
    over the documents.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    kind = "array<struct<item_id:long,first_word:int,n_words:int,similarity:double>>"

    def part(number: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == number).collect()
        index = index_items([r["id"] for r in rows], [r["text"] for r in rows])

        @F.arrow_udf(kind)
        def found(texts: pa.Array) -> pa.Array:
            rows = [row for piece in slices(texts) for row in find_items(piece, index)]
            fields = [("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]
            return pa.array(rows, pa.list_(pa.struct(fields)))

        return found(text)

    return F.concat(*[part(number) for number in range(parts)])
