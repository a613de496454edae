"""Hard negatives: for each anchor vector and each of its nearest neighbours of the same
label, the rows of other labels that score almost as high.

Scores are inner products of vectors scaled to whole numbers, so they are exact and
ties are real ties.  Anchors are searched against all rows.  Each task sorts the rows
it reads into buckets of similar length.  An anchor needs a row only if their inner
product can reach the least score that still counts:

* a bucket whose longest vector is too short is passed over;
* each coordinate of a row's direction must lie in a range around the anchor's; the
  sorted coordinate lists of the bucket give the rows in the ranges of the anchor's
  ``FOCUS`` largest coordinates, and only rows in all of them are verified.

Where the ranges leave most of a bucket, it is verified as a whole by one matrix
product.  No row is missed in either way.

Anchors go to the tasks in blocks of ``BLOCK`` at most, each with one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

BLOCK = 20_000
BUCKET = 2_048
FOCUS = 3
AT_ONCE = 512  # anchors in one matrix product
SLACK = 1e-6  # rounding of directions, which must not exclude a row
NONE = np.iinfo(np.int64).max


@dataclass
class Anchors:
    """Vectors to search for, each with one or more ranges of scores (``low`` to ``high``, a column per range).

    Each range gets its ``most`` best rows of the anchor's label, the anchor left out,
    or of all other labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of ``width`` numbers, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(sizes), width), dtype=np.int64)
    fits = place < width
    found[row[fits], place[fits]] = column.flatten().to_numpy(zero_copy_only=False)[fits]
    return found


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all pairs, in the fastest number type that holds them."""
    largest = _lengths(left).max(initial=0) * _lengths(right).max(initial=0)
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def _candidates(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchors, rows) to verify with each other; together all pairs whose product can reach ``least``."""
    long, longest = _lengths(anchors), _lengths(rows).max(initial=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (long * longest), -1.0)
        direction = np.nan_to_num(anchors / long[:, None])
        rows_to = np.nan_to_num(rows / _lengths(rows)[:, None])
    open_to_all = cosine <= 0
    reach = np.flatnonzero(open_to_all | (cosine <= 1 + SLACK))
    angle = np.arccos(np.clip(cosine, -1, 1))
    focus = np.argsort(-np.abs(direction), axis=1)[:, :FOCUS]
    away = np.arccos(np.clip(np.take_along_axis(direction, focus, axis=1), -1, 1))
    low = np.cos(np.minimum(np.pi, away + angle[:, None])) - SLACK
    high = np.cos(np.maximum(0, away - angle[:, None])) + SLACK

    lists = np.argsort(rows_to, axis=0)
    first, end = np.zeros(focus.shape, np.int64), np.full(focus.shape, len(rows))
    for coordinate in np.unique(focus[reach]):
        ordered = rows_to[lists[:, coordinate], coordinate]
        of = focus == coordinate
        first[of], end[of] = np.searchsorted(ordered, low[of]), np.searchsorted(ordered, high[of], side="right")
    shortest = (end - first).argmin(axis=1)
    few = ~open_to_all & ((end - first).min(axis=1) < len(rows) // 4)
    whole = reach[~few[reach]]
    for at in range(0, len(whole), AT_ONCE):
        yield whole[at : at + AT_ONCE], np.arange(len(rows))
    for a in reach[few[reach]]:
        best = shortest[a]
        inside = lists[first[a, best] : end[a, best], focus[a, best]]
        values = rows_to[np.ix_(inside, focus[a])]
        inside = inside[((values >= low[a]) & (values <= high[a])).all(axis=1)]
        if inside.size:
            yield np.array([a]), inside


def _best(found: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` of each range's (range, id, score), highest scores and then smallest ids first."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    start = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - start < most]


def _search(anchors: Anchors, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows for each range of each anchor, among the rows of one task."""
    found = np.zeros((0, 3), np.int64)
    low, ranges = anchors.low.copy(), anchors.low.shape[1]
    for batch in batches:
        rows = _matrix(batch["vector"], anchors.vectors.shape[1])
        ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        by_length = np.argsort(-_lengths(rows), kind="stable")
        for at in range(0, len(rows), BUCKET):
            bucket = by_length[at : at + BUCKET]
            least = low.min(axis=1)
            new = [found]
            for some, inside in _candidates(anchors.vectors, least, rows[bucket]):
                inside = bucket[inside]
                scores = _products(anchors.vectors[some], rows[inside])
                fits = (anchors.labels[some][:, None] == labels[inside]) == anchors.same_label
                if anchors.same_label:
                    fits &= anchors.ids[some][:, None] != ids[inside]
                a, r = np.nonzero(fits & (scores >= least[some][:, None]))
                score, a, row = scores[a, r], some[a], ids[inside[r]]
                for n in range(ranges):
                    within = (score >= low[a, n]) & (score <= anchors.high[a, n])
                    new.append(_best(np.column_stack([a * ranges + n, row, score])[within], anchors.most))
            found = _best(np.concatenate(new), anchors.most)
            of, start, count = np.unique(found[:, 0], return_index=True, return_counts=True)
            full = count == anchors.most
            low.flat[of[full]] = found[(start + count - 1)[full], 2]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], names=["range", "id", "score"])


def _found(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """(range, id, score, rank) of the best of all rows."""
    found = rows.mapInArrow(lambda batches: _search(anchors, batches), "range long, id long, score long")
    order = Window.partitionBy("range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.most)


def usable_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that have all three and only finite numbers, these times
    ``scale`` and rounded down."""
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector")
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` picks anchors by the column ``id``.  An anchor's positives are its best
    ``positives`` other rows of the same label; each gets the best ``negatives`` rows of
    other labels that score at most as high and at least ``least_percent`` of it.  Equal
    scores are ordered by id.

    Rows with a null id, label, vector or component, or a component that is not finite,
    take no part.  Missing trailing components count as 0.  Repeated rows each take part.
    Anchors without such rows give none, and so does an empty table.  Scores must fit
    64 bits.  Other columns are ignored.
    """
    rows = stored(usable_vectors(vectors, id_col, label_col, vector_col, scale), "vectors")
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    mined = [_mine(rows, anchors.where(block == n), positives, negatives, least_percent) for n in range(blocks)]
    return reduce(DataFrame.unionByName, mined)


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """``hard_negatives`` for one block of anchors."""
    block = anchors.toArrow().combine_chunks()
    n = len(block)
    vectors = block["vector"].combine_chunks() if n else pa.array([], pa.list_(pa.int64()))
    width = max([1, *vectors.value_lengths().to_pylist()])
    who = (block["id"].to_numpy(), block["label"].to_numpy(), _matrix(vectors, width))
    near = Anchors(*who, np.full((n, 1), -NONE), np.full((n, 1), NONE), same_label=True, most=positives)
    known = _found(rows, near).toArrow()
    a, place = known["range"].to_numpy(), known["rank"].to_numpy() - 1
    low, high, ids = np.full((n, positives), NONE), np.full((n, positives), -NONE), np.zeros((n, positives), np.int64)
    high[a, place], ids[a, place] = known["score"].to_numpy(), known["id"].to_numpy()
    low[a, place] = -(-least_percent * high[a, place] // 100)
    below = Anchors(*who, low, high, same_label=False, most=negatives)
    pairs = pd.DataFrame({"range": np.arange(n * positives), "anchor_id": np.repeat(who[0], positives),
                          "positive_id": ids.ravel(), "positive_score": high.ravel()})
    schema = "range long, anchor_id long, positive_id long, positive_score long"
    found = _found(rows, below).join(rows.sparkSession.createDataFrame(pairs, schema), "range")
    return stored(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                               F.col("score").alias("negative_score")), "negatives")
