"""Gold aggregates over silver bookings and what is derived from them.

``MONTHLY`` is the headline table: bookings count and revenue per calendar
month of ``created_at``.  Every refresh recomputes only the months touched by
new silver commits and upserts them (see :mod:`strata.operators.incremental`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.temporal import as_timestamp, month_of, year_of
from strata.operators.incremental import Aggregate
from strata.sources.schemas import BIGINT, DATE, DOUBLE, INT, schema

MONTHLY_SCHEMA = schema(("year", INT), ("month", INT), ("total_count", BIGINT), ("total_revenue", DOUBLE))
DAILY_SCHEMA = schema(("day", DATE), ("total_count", BIGINT), ("total_revenue", DOUBLE))

# Monthly count and revenue straight from the source bookings table: epoch
# seconds bucketed by UTC month, repeats counted, revenue summed exactly.
MONTHLY_BOOKINGS_SQL = """
SELECT CAST(year(make_timestamp(created_at * 1000000)) AS INT)    AS year,
       CAST(month(make_timestamp(created_at * 1000000)) AS INT)   AS month,
       count(booking_id)                                          AS total_count,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE)  AS total_revenue
FROM bookings
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def instant(df: DataFrame, name: str) -> Column:
    """A time column of silver as a TIMESTAMP, whatever its landed encoding."""
    return as_timestamp(F.col(name), df.schema[name].dataType.simpleString())


def _monthly_rows(silver: DataFrame) -> DataFrame:
    ts = instant(silver, "created_at")
    return silver.where(ts.isNotNull()).select(
        year_of(ts).alias("year"), month_of(ts).alias("month"), "booking_id", "total_amount"
    )


def _count_and_revenue() -> list[Column]:
    return [F.count("booking_id").alias("total_count"), F.sum("total_amount").alias("total_revenue")]


MONTHLY = Aggregate(keys=["year", "month"], schema=MONTHLY_SCHEMA, rows=_monthly_rows, measures=_count_and_revenue)


def _daily_rows(silver: DataFrame) -> DataFrame:
    ts = instant(silver, "created_at")
    return silver.where(ts.isNotNull()).select(F.to_date(ts).alias("day"), "booking_id", "total_amount")


DAILY = Aggregate(keys=["day"], schema=DAILY_SCHEMA, rows=_daily_rows, measures=_count_and_revenue)


def monthly_full(silver: DataFrame) -> DataFrame:
    """The monthly table computed over all of silver (no increments)."""
    return MONTHLY.aggregate(_monthly_rows(silver))


def yearly_rollup(monthly: DataFrame) -> DataFrame:
    """Months rolled up to years: month rows, count and revenue (NULL if all NULL)."""
    return monthly.groupBy("year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total_count").cast("long").alias("total_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change against the immediately preceding calendar month.

    The previous month is found by an equi-join on a month index, so a gap in
    the calendar gives NULL instead of the revenue of an older month.
    """
    cur = monthly.select("year", "month", "total_revenue", _month_index(F.col("year"), F.col("month")).alias("_idx"))
    prev = monthly.select(
        (_month_index(F.col("year"), F.col("month")) + 1).alias("_idx"), F.col("total_revenue").alias("prev_revenue")
    )
    joined = cur.join(prev, "_idx", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0) & F.col("total_revenue").isNotNull(),
        (F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("year", "month", "total_revenue", "prev_revenue", growth.alias("growth"))


def running_totals(monthly: DataFrame) -> DataFrame:
    """Year-to-date count and revenue by month (NULL revenue counts as 0)."""
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        F.sum("total_count").over(ytd).cast("long").alias("ytd_count"),
        F.sum(F.coalesce(F.col("total_revenue"), F.lit(0.0))).over(ytd).alias("ytd_revenue"),
    )


def incremental_differences(gold: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Months where a maintained monthly table and a full recompute disagree."""
    g = gold.select("year", "month", F.col("total_count").alias("gold_count"), F.col("total_revenue").alias("gold_revenue"))
    f = recomputed.select(
        "year", "month", F.col("total_count").alias("full_count"), F.col("total_revenue").alias("full_revenue")
    )
    both = g.join(f, ["year", "month"], "full_outer")
    rev_same = (F.col("gold_revenue").isNull() & F.col("full_revenue").isNull()) | (
        F.abs(F.col("gold_revenue") - F.col("full_revenue"))
        <= F.greatest(F.abs(F.col("gold_revenue")), F.abs(F.col("full_revenue"))) * F.lit(tolerance)
    )
    differs = ~F.col("gold_count").eqNullSafe(F.col("full_count")) | ~F.coalesce(rev_same, F.lit(False))
    return both.where(differs).select("year", "month", "gold_count", "full_count", "gold_revenue", "full_revenue")
