"""The layer building blocks, each run on its own over the bookings table.

Each function lands bookings in a fresh lake as three silver commits (the
first landing batch, the second, then the rest) where a block needs commits,
and returns what that one block computes, so it can be checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.refine import missing_id_flag
from strata.functions.temporal import epoch_seconds_to_timestamp, month_of, parse_date_text, year_of
from strata.operators.incremental import semi_join
from strata.operators.upsert import merge_upsert
from strata.plans import gold as gold_plans
from strata.plans.bookings import date_rule_sql
from strata.plans.layers import fresh_lake, land_and_refine, source_table
from strata.plans.pipeline import read_silver_table
from strata.sources.lake import Lake
from strata.streaming.silver import COMMIT_VERSION, latest_version

BOOKINGS = "bookings"


def _three_commits(spark: SparkSession, source_dir: str) -> Lake:
    lake = fresh_lake(spark, "blocks")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = sorted(r[0] for r in source.select("landing_batch").distinct().collect())
    for step in (batches[:1], batches[1:2], batches[2:]):
        if step:
            land_and_refine(spark, source, lake, BOOKINGS, step)
    return lake


def _months(df: DataFrame) -> DataFrame:
    ts = F.col("created_at")
    return df.where(ts.isNotNull()).select(year_of(ts).alias("year"), month_of(ts).alias("month"))


def changed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (year, month) of the rows silver commit 1 added."""
    silver = read_silver_table(spark, _three_commits(spark, source_dir), BOOKINGS)
    return _months(silver.where(F.col(COMMIT_VERSION) == 1)).distinct()


def affected_rows_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """All silver rows whose month is among the months commit 1 touched."""
    silver = read_silver_table(spark, _three_commits(spark, source_dir), BOOKINGS)
    touched = _months(silver.where(F.col(COMMIT_VERSION) == 1)).distinct()
    rows = silver.withColumns({"year": year_of(F.col("created_at")), "month": month_of(F.col("created_at"))})
    return semi_join(rows, touched, ["year", "month"]).select(
        "booking_id", "landing_batch", "year", "month", "total_amount"
    )


def monthly_count_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of booking ids and sum of amounts per month over all of silver."""
    return gold_plans.monthly_full(read_silver_table(spark, _three_commits(spark, source_dir), BOOKINGS))


def merge_upsert_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly aggregate of commit 0 upserted with that of commits 1 and 2."""
    silver = read_silver_table(spark, _three_commits(spark, source_dir), BOOKINGS)
    target = gold_plans.monthly_full(silver.where(F.col(COMMIT_VERSION) == 0))
    source = gold_plans.monthly_full(silver.where(F.col(COMMIT_VERSION) >= 1))
    return merge_upsert(target, source, ["year", "month"])


def latest_commit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver's newest commit after three commits, with the rows it holds."""
    lake = _three_commits(spark, source_dir)
    newest = latest_version(spark, lake.silver(BOOKINGS))
    silver = read_silver_table(spark, lake, BOOKINGS)
    return silver.where(F.col(COMMIT_VERSION) == F.lit(newest)).groupBy(COMMIT_VERSION).agg(
        F.count(F.lit(1)).alias("rows")
    )


def typed_bookings_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Epoch instants, date text, year-month and the missing-id flag per booking row."""
    df = source_table(spark, source_dir, BOOKINGS)
    created = epoch_seconds_to_timestamp(F.col("created_at"))
    return df.select(
        "booking_id",
        created.alias("created_at"),
        epoch_seconds_to_timestamp(F.col("updated_at")).alias("updated_at"),
        parse_date_text(F.col("check_in")).alias("check_in"),
        parse_date_text(F.col("check_out")).alias("check_out"),
        year_of(created).alias("year"),
        month_of(created).alias("month"),
        missing_id_flag(df.columns).alias("is_invalid"),
    )


_STEPS_SQL = """
SELECT *, CAST(year(make_timestamp(created_at * 1000000)) AS INT) AS y,
          CAST(month(make_timestamp(created_at * 1000000)) AS INT) AS m,
          least(dense_rank() OVER (ORDER BY landing_batch) - 1, 2) AS commit_version
FROM bookings"""

# Months of the second landing batch (silver commit 1).
CHANGED_PERIODS_SQL = f"""
WITH b AS ({_STEPS_SQL})
SELECT DISTINCT y AS year, m AS month FROM b WHERE commit_version = 1 AND created_at IS NOT NULL
"""

# Rows of every batch whose month the second landing batch touched.
AFFECTED_ROWS_SQL = f"""
WITH b AS ({_STEPS_SQL})
SELECT booking_id, CAST(landing_batch AS BIGINT) AS landing_batch, y AS year, m AS month, total_amount FROM b
WHERE (y, m) IN (SELECT (y, m) FROM b WHERE commit_version = 1 AND created_at IS NOT NULL)
"""

# Monthly aggregate of the first batch, months of later batches replaced or added.
MERGE_UPSERT_SQL = f"""
WITH b AS ({_STEPS_SQL}),
t AS (SELECT y, m, count(booking_id) AS c, sum(total_amount) AS r FROM b
      WHERE commit_version = 0 AND created_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT y, m, count(booking_id) AS c, sum(total_amount) AS r FROM b
      WHERE commit_version >= 1 AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT y AS year, m AS month, c AS total_count, r AS total_revenue FROM t WHERE (y, m) NOT IN (SELECT (y, m) FROM s)
UNION ALL
SELECT y, m, c, r FROM s
"""

# Rows held by the newest of three commits.
LATEST_COMMIT_SQL = f"""
WITH b AS ({_STEPS_SQL})
SELECT CAST(2 AS BIGINT) AS commit_version, count(*) AS rows FROM b WHERE commit_version = 2
"""

# Silver column rules applied to every bookings row.
TYPED_COLUMNS_SQL = f"""
SELECT booking_id, make_timestamp(created_at * 1000000) AS created_at, make_timestamp(updated_at * 1000000) AS updated_at,
       {date_rule_sql('check_in')} AS check_in, {date_rule_sql('check_out')} AS check_out,
       CAST(year(make_timestamp(created_at * 1000000)) AS INT) AS year,
       CAST(month(make_timestamp(created_at * 1000000)) AS INT) AS month,
       (booking_id IS NULL OR user_id IS NULL OR property_id IS NULL) AS is_invalid
FROM bookings
"""
