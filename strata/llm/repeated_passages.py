"""Passages that occur more than once in a corpus, cut from its documents.

A repeat is a run of at least ``window`` words that also stands elsewhere in the
corpus.  No document is held against all others; passages are found by content:

1. Every window of ``window`` words has an anchor, the word run in it with the
   smallest hash.  Equal windows have equal anchors, so a window whose anchor
   occurs once in the corpus is new text.  Consecutive windows with one anchor
   form a factor.
2. A factor that occurs elsewhere in full is a repeat.
3. Other factors whose anchor is shared may repeat in part, up to or across
   their boundaries, so their windows are looked up one by one among those of
   all factors with shared anchors.

Counts are combined before each shuffle, so a passage that a third of all
documents share costs no more than others, and no group is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WORD_BASE, cuts, run_hashes, split_words
from strata.session import shared_dir

WINDOW = 35
_ANCHOR_WORDS = 6


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _factors(column: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Factors of the texts: row, first word, number of windows, hashes of anchor and
    words, and ``weight``, 2 where the factor may repeat within itself."""
    words = split_words(column)
    n, anchor_words = len(words.doc), min(_ANCHOR_WORDS, window)
    begins = np.flatnonzero(words.doc[: max(0, n - window + 1)] == words.doc[window - 1 :]) if n >= window else np.zeros(0, np.int64)
    if not len(begins):
        none = np.zeros(0, np.int64)
        return {k: none for k in ("row", "first_word", "windows", "anchor", "content", "weight")}
    at = np.arange(n - anchor_words + 1)
    runs = run_hashes(words.hash, at, at + anchor_words, WORD_BASE)
    width = window - anchor_words + 1
    anchor = _sliding_min(runs, width)[begins]
    # Word runs that come back within a window's reach, as in text that repeats one phrase.
    order = np.argsort(runs, kind="stable")
    near = (runs[order[1:]] == runs[order[:-1]]) & (order[1:] - order[:-1] <= width)
    change = np.zeros(n + 2, np.int64)
    np.add.at(change, np.maximum(order[:-1][near] - width + 1, 0), 1)
    np.add.at(change, order[1:][near] + 1, -1)
    looped = np.cumsum(change)[begins] > 0
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (begins[1:] != begins[:-1] + 1) | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(begins)))
    start = begins[first]
    return {
        "row": words.doc[start],
        "first_word": start - words.first[words.doc[start]],
        "windows": count,
        "anchor": anchor[first].view(np.int64),
        "content": run_hashes(words.hash, start, start + count + window - 1, WORD_BASE).view(np.int64),
        "weight": 1 + np.logical_or.reduceat(looped, first),
    }


def _find_factors(window: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in cuts(batch.column("text")):
                part = batch.slice(row, stop - row)
                found = _factors(part.column("text"), window)
                of = found.pop("row")
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").take(pa.array(of)), part.column("b").take(pa.array(of))]
                    + [pa.array(v.astype(np.int64)) for v in found.values()],
                    ["a", "b", *found],
                )

    return parse


def _find_windows(window: int):
    """Hashes of all windows of the factors listed in ``open``."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop in cuts(batch.column("text")):
                part = batch.slice(row, stop - row)
                words, listed = split_words(part.column("text")), part.column("open")
                row_of, factor = listed.value_parent_indices().to_numpy(), listed.flatten()
                start, count, known = (factor.field(k).to_numpy(zero_copy_only=False) for k in ("first_word", "windows", "known"))
                each = np.repeat(np.arange(len(start)), count)
                word = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                at = words.first[row_of[each]] + word
                doc = pa.array(row_of[each])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("a").take(doc),
                        part.column("b").take(doc),
                        pa.array(word.astype(np.int64)),
                        pa.array(run_hashes(words.hash, at, at + window, WORD_BASE).view(np.int64)),
                        pa.array(known[each].astype(bool)),
                    ],
                    ["a", "b", "first_word", "content", "known"],
                )

    return look


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in ``spans``, the others joined by one space."""
    results = []
    for row, stop in cuts(texts):
        part, cut = texts.slice(row, stop - row), spans.slice(row, stop - row)
        words = split_words(part)
        first, n = words.first, len(words.doc)
        change = np.zeros(n + 1, np.int64)
        of, span = cut.value_parent_indices().to_numpy(), cut.flatten()
        begin = first[of] + span.field("first_word").to_numpy(zero_copy_only=False)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + span.field("words").to_numpy(zero_copy_only=False), -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        doc, start, end = words.doc[kept], words.start[kept], words.end[kept]
        between = np.zeros(len(kept), dtype=bool)
        between[:-1] = doc[1:] == doc[:-1]
        # A kept word that another follows has white space after it in the text.
        data = np.append(words.data, np.uint8(0x20))
        data[end[between]] = 0x20
        change = np.zeros(len(data) + 1, np.int8)
        change[start] += 1
        np.add.at(change, end + between, -1)
        inside = np.cumsum(change[:-1], dtype=np.int8) > 0
        size = np.bincount(doc, weights=end - start + between, minlength=len(part)).astype(np.int64)
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        text = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes()))
        total = np.diff(first)
        left = np.bincount(doc, minlength=len(part))
        results.append(pa.StructArray.from_arrays([text, pa.array(total), pa.array(total - left)], ["text", "n_words", "n_removed"]))
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return pa.concat_arrays([r.cast(kind) for r in results]) if results else pa.array([], kind)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(a, b, spans) for the rows of ``docs`` (a, b, text, more) with repeated passages:
    the word ranges covered by a window whose words also start somewhere else."""
    factors = docs.select("a", "b", "text").mapInArrow(
        _find_factors(window), "a long, b long, first_word long, windows long, anchor long, content long, weight long"
    )
    shared = factors.groupBy("anchor").agg(F.sum("weight").alias("n")).where("n > 1").select("anchor")
    factors = factors.join(shared, "anchor").drop("weight").checkpoint()

    place = F.xxhash64("a", "b", "first_word")
    contents = factors.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(place).alias("one"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    judged = factors.join(contents.join(anchors, "anchor"), ["anchor", "content"]).withColumn("known", F.col("times") > 1)
    whole = judged.where("known").select("a", "b", "first_word", (F.col("windows") + window - 1).alias("words"))

    # One of each repeated factor stands for all, so that parts of others are found in it.
    opened = (
        judged.where(~F.col("known") | ((F.col("contents") > 1) & (place == F.col("one"))))
        .groupBy("a", "b")
        .agg(F.collect_list(F.struct("first_word", "windows", "known")).alias("open"))
    )
    windows = docs.join(opened, ["a", "b"]).mapInArrow(
        _find_windows(window), "a long, b long, first_word long, content long, known boolean"
    )
    repeated = (
        windows.groupBy("content")
        .agg(F.sum(F.when(F.col("known"), 2).otherwise(1)).alias("n"))
        .where("n > 1")
        .select("content")
    )
    partial = windows.where(~F.col("known")).join(repeated, "content", "left_semi")
    spans = whole.unionByName(partial.select("a", "b", "first_word", F.lit(window).cast("long").alias("words")))
    return spans.groupBy("a", "b").agg(F.collect_list(F.struct("first_word", "words")).alias("spans"))


def cut_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from the text, and ``n_words`` and ``n_removed``.

    A word goes when it is covered by ``window`` consecutive words of one text
    whose sequence also starts anywhere else, in the same text or another; all
    occurrences go.  The words left are joined by one space.  Null and empty
    texts have no words and become empty; rows that repeat a text repeat its
    passages.  Extra columns pass through, except those named like a result.
    """
    shared_dir(docs.sparkSession)
    passed = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rows = docs.select(
        F.struct(*passed).alias("doc"),
        F.xxhash64(id_col).alias("a"),
        F.xxhash64(text_col).alias("b"),
        F.col(text_col).alias("text"),
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<first_word:long,words:long>>"))
    without = F.arrow_udf(_without, "struct<text:string,n_words:long,n_removed:long>")
    cut = rows.join(repeated_spans(rows, window), ["a", "b"], "left").select("doc", without("text", spans).alias("cut"))
    return cut.select("doc.*", F.col("cut.text").alias(text_col), "cut.n_words", "cut.n_removed")
