"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_root

FILTER_BITS = 1 << 27


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written as Parquet and read back.

    This cuts their lineage, survives lost executors, and tells Spark their true
    size, so that it need not shuffle a large table to join it with a small one.
    """
    folder = scratch_root(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def possible_member(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test of 64-bit hashes that is true for all in ``keys``, and for few others.

    Rows that fail it need not be moved to be joined with ``keys``.  It takes 16 MB however
    many keys there are; from about a hundred million on, more and more other rows pass.
    """
    place = (F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1).alias("place")
    parts = keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
    found = parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, some in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % FILTER_BITS
        return pd.Series((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    return test


def keep_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc, a, b) whose hashes ``marks`` (a, b, kept) keeps, as they were before they were keyed.

    Of rows that repeat both hashes one stays.  Only rows that may have to go are moved.
    """
    checked = marks.groupBy("a", "b").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times"))
    checked = stored(checked.where("not kept or times > 1"), "checked")
    may_go = possible_member(checked, "a")(F.col("a"))
    tried = docs.where(may_go).join(checked, ["a", "b"], "left")
    repeated = tried.where("kept").dropDuplicates(["a", "b"])
    return docs.where(~may_go).select("doc.*").unionByName(tried.where("kept is null").select("doc.*")).unionByName(repeated.select("doc.*"))
