"""Top-n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    ``order`` must break ties (end it with a unique column) so ranks are
    deterministic.  Feed it rows already aggregated to one per ranked item, so
    a group holds at most as many rows as it has distinct items.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_column) <= n)
