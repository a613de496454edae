import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives as search
from strata.llm.hard_negatives import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<double>, id string"


def plain(rows, anchors):
    """The same search by comparing every anchor with every row."""
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for a in (r for r in rows if anchors(r[0])):
        ranked = sorted(rows, key=lambda r: (-score(a, r), r[0]))
        for p in [r for r in ranked if r[1] == a[1] and r[0] != a[0]][:5]:
            fits = [r for r in ranked if r[1] != a[1] and 80 * score(a, p) <= 100 * score(a, r) <= 100 * score(a, p)]
            found += [(a[0], p[0], k + 1, r[0], score(a, p), score(a, r)) for k, r in enumerate(fits[:5])]
    return sorted(found)


def rows(kind):
    """Made-up vectors: spread, in tight groups, of very unequal length, or mostly copies of one."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 8))
    if kind == "groups":
        vectors = draw.normal(size=(12, 8))[np.arange(600) % 12] + 0.02 * vectors
    if kind == "lengths":
        vectors *= draw.pareto(1, size=(600, 1))
    if kind == "copies":
        vectors[200:] = vectors[0]
    made = [(i, int(i % 7), [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, made[0][2], ""), (1010, 1, None, ""), (1020, 1, [None] * 8, ""), (1030, 1, [float("nan")] * 8, ""),
           (1040, 1, [float("inf")] * 8, ""), (1050, 2, [0.0] * 8, ""), (1060, 3, [1.0, 2.0], ""), (1070, 3, [], "")]
    return made + odd


@pytest.mark.parametrize("kind", ["spread", "groups", "lengths", "copies"])
def test_equals_comparing_every_anchor_with_every_row(spark, monkeypatch, kind):
    monkeypatch.setattr(search, "BLOCK", 25)
    data = rows(kind)
    found = hard_negatives(spark.createDataFrame(data, COLUMNS).repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(data, lambda i: i % 10 == 0)


def test_coordinate_ranges_leave_out_rows_but_none_that_counts():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 6))
    centres *= 500 / np.sqrt((centres**2).sum(axis=1, keepdims=True))
    vectors = (centres[np.arange(2000) % 40] + draw.normal(size=(2000, 6))).astype(np.int64)
    anchors = vectors[:50]
    products = anchors @ vectors.T
    least = (0.98 * (anchors**2).sum(axis=1)).astype(np.int64)
    given = {(a, r) for some, inside in search._candidates(anchors, least, vectors) for a in some for r in inside}
    assert {(a, r) for a, r in zip(*np.nonzero(products >= least[:, None]))} <= given
    assert len(given) < products.size / 4


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], COLUMNS), F.col("id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], ""), (10, 1, [1.0], "")], COLUMNS)
    assert hard_negatives(alone, F.col("id") % 7 == 0).count() == 0
    assert hard_negatives(alone, F.col("id") % 10 == 0).count() == 0
