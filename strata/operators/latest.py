"""One row per key chosen by an ordering, as a single grouped aggregation.

``max(struct(rank..., value))`` per key picks, for every column, the value of
the highest-ranked row; among rows tied on the rank the greatest non-NULL value
wins (a NULL sorts below any value).  Because it is an ordinary aggregate,
Spark combines rows map-side before the shuffle, so a key holding a large share
of the rows costs no more than any other key, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_lowest(c: Column) -> Column:
    """A rank component that sorts NULL below every value."""
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column],
    columns: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """For each key, ``columns`` taken from the row with the greatest ``rank``.

    Ties on the rank resolve per column to the greatest non-NULL value.
    ``extra`` aggregates (counts, minimums) are computed in the same pass.
    """
    rank_fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)]
    picks = [
        F.max(F.struct(*rank_fields, F.col(c).isNotNull().alias("_p"), F.col(c).alias("_v")))
        .getField("_v")
        .alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*picks, *extra)


def last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per key, each column's value from the last row (by ``order``) where it is not NULL."""
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order_fields, F.col(c).alias("_v")))).getField("_v").alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)
