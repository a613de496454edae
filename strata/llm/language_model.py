"""Masked pseudo-likelihood of documents.

A small neural network predicts every word from the words on both sides of it.
A document's score is the sum of the log-probabilities that its words get, each
with the word itself hidden.

The model has a fixed size, whatever the size of the corpus.  Words that make up at
least one in ``COMMON`` words of the corpus have a place of their own, and there can
be no more than ``COMMON`` of those.  All others share ``RARE`` places with words that
end alike, as these tend to be of one language and used alike.  The network predicts
the place.  Within a shared place a word's probability is its share of the place's
words in the corpus, so rare words still differ by how often they occur.  All words
are counted; the counts are looked up by hash in a table of ``CELLS``, where words that
meet are counted together.

Training reads all documents in every round: each
partition starts from the same weights and learns at one position in ``ROUNDS``,
another one each round, so that every word is predicted once.  The partitions'
weights are averaged by the words they learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.llm.words import Words, mix, slices, split_words

COMMON = 1 << 10
RARE = 128
CELLS = 1 << 22
SIDE = 2  # words seen on each side
WIDTH = 8
HIDDEN = 16
ROUNDS = 2
STEP = 512  # positions worked on at once


@dataclass
class WindowModel:
    """``frequent``: sorted hashes of the words with their own place; ``rank``: their ids, which
    follow the ``RARE`` shared ones by falling frequency.  For scoring only: ``counts``, the
    logarithm of how often the rare words of each cell occur, and ``shared``, that of each shared place."""

    frequent: np.ndarray
    rank: np.ndarray
    weights: dict[str, np.ndarray]
    counts: np.ndarray | None = None
    shared: np.ndarray | None = None

    def tokens(self, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """All words, the id of each one's place and the ids around it."""
        words = split_words(column)
        place = np.searchsorted(self.frequent, words.hash)
        known = place < len(self.frequent)
        known[known] = self.frequent[place[known]] == words.hash[known]
        ids = _endings(words)
        ids[known] = self.rank[place[known]]
        beyond = RARE + len(self.frequent)
        padded = np.pad(ids, SIDE, constant_values=beyond)
        doc = np.pad(words.doc, SIDE, constant_values=-1)
        around = []
        for step in [*range(-SIDE, 0), *range(1, SIDE + 1)]:
            at = slice(SIDE + step, SIDE + step + len(ids))
            around.append(np.where(doc[at] == words.doc, padded[at], beyond))
        return words, ids, np.column_stack(around)

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context, hidden layer, and a column with the probabilities of all places for each row of ``around``."""
        w = self.weights
        x = w["words"].take(around.ravel(), axis=0).reshape(len(around), -1)
        h = np.tanh(x @ w["in"] + w["in0"])
        y = w["out"] @ h.T
        y += w["out0"][:, None]
        y -= y.max(axis=0)
        np.exp(y, out=y)
        y /= y.sum(axis=0)
        return x, h, y

    def log_probabilities(self, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Of the places ``ids``, each between those ``around`` it."""
        out = np.empty(len(ids))
        for at in range(0, len(ids), STEP):
            own = ids[at : at + STEP]
            _, _, y = self._forward(around[at : at + STEP])
            out[at : at + STEP] = np.log(np.maximum(y[own, np.arange(len(own))], 1e-30))
        return out

    def word_log_probabilities(self, words: Words, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Of the words themselves; one that the corpus doesn't have counts as if it occurred once."""
        chance, rare = self.log_probabilities(ids, around), ids < RARE
        chance[rare] += self.counts[words.hash[rare] % np.uint64(CELLS)] - self.shared[ids[rare]]
        return chance

    def learn(self, ids: np.ndarray, around: np.ndarray, pace: dict[str, np.ndarray], rate: float = 0.05) -> None:
        """One step of Adagrad; ``pace`` holds its sums of squares."""
        w = self.weights
        x, h, y = self._forward(around)
        y[ids, np.arange(len(ids))] -= 1
        y /= len(ids)
        to_h = (y.T @ w["out"]) * (1 - h**2)
        to_x = (to_h @ w["in"].T).reshape(-1, WIDTH)
        seen = around.ravel()
        words = [np.bincount(seen, weights=to_x[:, k], minlength=len(w["words"])) for k in range(WIDTH)]
        slopes = {"words": np.column_stack(words), "in": x.T @ to_h, "in0": to_h.sum(axis=0), "out": y @ h, "out0": y.sum(axis=1)}
        for k, slope in slopes.items():
            pace[k] += slope**2
            w[k] -= rate * slope / (np.sqrt(pace[k]) + 1e-6)


def _endings(words: Words) -> np.ndarray:
    """The shared place of each word, by its last two bytes."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before + np.uint64(1)) % np.uint64(RARE)).astype(np.int64)


def _vocabulary(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, their ids, how often each id occurs, and how often the words of each cell do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words = split_words(part)
                word, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                place = _endings(words)[first]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(place), pa.array(n.astype(np.int64))], ["word", "place", "n"])

    counted = texts.mapInArrow(count, "word long, place long, n long").groupBy("word", "place").agg(F.sum("n").alias("n"))
    counted = stored(counted, "words")
    least = (counted.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, rare = counted.where(F.col("n") >= least).toArrow(), counted.where(F.col("n") < least)
    word, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.lexsort((word, -n))
    by_hash = np.argsort(word[order])

    def totals(key: Column, size: int) -> np.ndarray:
        found = rare.groupBy(key.cast("int").alias("at")).agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(found["at"].to_numpy(), weights=found["n"].to_numpy(), minlength=size)

    cells = totals(F.col("word").bitwiseAND(F.lit(CELLS - 1)), CELLS)
    return word[order][by_hash], RARE + by_hash, np.append(totals(F.col("place"), RARE), n[order]), cells


def _table(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of ``WIDTH``."""
    flat = np.concatenate([v.ravel() for v in weights.values()])
    return np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)


def _weights(table: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    parts = np.split(table.ravel(), np.cumsum([v.size for v in like.values()]))
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), parts)}


def _start(times: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """Small random weights, with which every place has about its share of the corpus."""
    draw = np.random.default_rng(seed)
    some = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    return {
        "words": some(len(times) + 1, WIDTH),  # the last stands for what lies beyond the text
        "in": some(2 * SIDE * WIDTH, HIDDEN), "in0": np.zeros(HIDDEN, np.float32),
        "out": some(len(times), HIDDEN), "out0": np.log(times + 0.5).astype(np.float32),
    }


def fit_window_model(docs: DataFrame, text_col: str = "text", seed: int = 3) -> WindowModel:
    """Learn from all texts of ``docs``; null and empty ones teach nothing."""
    texts = docs.select(F.col(text_col).alias("text"))
    frequent, rank, times, cells = _vocabulary(texts)
    model = WindowModel(frequent, rank, _start(times, seed))
    columns = [f"w{k}" for k in range(WIDTH)]

    for turn in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], now: WindowModel = model, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = replace(now, weights={k: v.copy() for k, v in now.weights.items()})
            pace, seen = {k: np.zeros_like(v) for k, v in own.weights.items()}, 0
            for batch in batches:
                for part in slices(batch.column(0)):
                    _, ids, around = own.tokens(part)
                    hidden = np.arange(turn, len(ids), ROUNDS)
                    for at in range(0, len(hidden), STEP):
                        places = hidden[at : at + STEP]
                        own.learn(ids[places], around[places], pace)
                    seen += len(hidden)
            if seen:
                table = _table(own.weights)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(table))), pa.array(np.full(len(table), seen)), *(pa.array(np.ascontiguousarray(c)) for c in table.T)],
                    ["place", "seen", *columns],
                )

        learnt = texts.mapInArrow(learn, "place long, seen long, " + ", ".join(f"{c} float" for c in columns))
        means = [(F.sum(F.col(c) * F.col("seen").cast("double")) / F.sum("seen")).cast("float").alias(c) for c in columns]
        mean = learnt.groupBy("place").agg(*means).toArrow()
        if mean.num_rows:
            table = np.empty((mean.num_rows, WIDTH), np.float32)
            place = mean.column("place").to_numpy()
            for k, c in enumerate(columns):
                table[place, k] = mean.column(c).to_numpy()
            model = replace(model, weights=_weights(table, model.weights))
    log = lambda n: np.log(n).astype(np.float32)
    return replace(model, counts=log(np.maximum(cells, 1)), shared=log(times[:RARE] + 1))


def pseudo_likelihood(text: Column, model: WindowModel) -> Column:
    """A struct of ``n_words`` and ``log_probability``, the sum over all words.
    Null and empty texts have no words and a sum of 0."""

    def score(texts: pa.Array) -> pa.Array:
        counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in slices(texts):
            words, ids, around = model.tokens(part)
            chance = model.word_log_probabilities(words, ids, around)
            counts.append(np.bincount(words.doc, minlength=len(part)))
            sums.append(np.bincount(words.doc, weights=chance, minlength=len(part)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))], ["n_words", "log_probability"])

    return F.arrow_udf(score, "struct<n_words:long,log_probability:double>")(text)
