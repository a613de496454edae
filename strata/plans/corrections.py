"""Corrections of landed data that carry through silver and gold.

Each finds out by itself what is still to do, so running it again, or after a crash,
finishes the work and then changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import month_of, year_of
from strata.plans.layers import BOOKINGS, fresh_lake, source_table
from strata.plans.pipeline import gold_table, read_bronze_table, run_job
from strata.sources.lake import Lake
from strata.sources.landing import batch_folder, land_entity
from strata.sources.paths import oldest_file_time
from strata.streaming.corrections import record_correction
from strata.streaming.silver import PERIOD, correct_silver, latest_version, period_column, replacement_rows

# Epoch values from here on are read as milliseconds: as seconds they lie after the year 5138.
FIRST_MILLISECONDS = 100_000_000_000


def replace_batch(spark: SparkSession, lake: Lake, entity: str, batch: int) -> DataFrame:
    """Put a landing batch that was delivered again in place of its first delivery, in every layer.

    The new files have replaced the old ones in the batch's landing folder.  Rows of files
    that lay there before are taken back from bronze and silver; then an ordinary run
    ingests the new files and recomputes the months that lost or gained rows.  Returns the
    entity's first gold table.
    """
    folder = f"{lake.landing(entity)}/{batch_folder(batch)}"
    landed = oldest_file_time(spark, folder) or int(time.time() * 1000)
    stale = (
        f"contains(file_path, '/{entity}/{batch_folder(batch)}/')"
        f" and file_modification_time < timestamp_millis({landed})"
    )
    if not read_bronze_table(spark, lake, entity).where(stale).isEmpty():
        record_correction(spark, lake.bronze_corrections(entity), stale)
    silver_dir = lake.silver(entity, lake.active_generation(spark, entity))
    if latest_version(spark, silver_dir) is not None:
        correct_silver(spark, silver_dir, stale)
    return run_job(spark, lake, entity)


def repair_milliseconds(spark: SparkSession, lake: Lake, entity: str = "bookings", column: str = "created_at") -> DataFrame:
    """Correct silver instants that were delivered in milliseconds but read as seconds.

    They become the instant meant, cut to whole seconds; gold is refreshed for the months
    they leave and those they reach.  Bronze keeps what was delivered, so a full rebuild
    needs the repair again.  Returns the entity's first gold table.
    """

    def repaired(rows: DataFrame) -> DataFrame:
        meant = F.timestamp_seconds(F.floor(F.unix_seconds(column) / 1000))
        rows = rows.withColumn(column, meant)
        return rows.withColumn(PERIOD, period_column(rows, column)) if PERIOD in rows.columns else rows

    silver_dir = lake.silver(entity, lake.active_generation(spark, entity))
    correct_silver(spark, silver_dir, f"{column} >= timestamp_seconds({FIRST_MILLISECONDS})", repaired)
    return run_job(spark, lake, entity)


def restated_months(spark: SparkSession, lake: Lake, entity: str = BOOKINGS, name: str = "bookings_monthly") -> DataFrame:
    """The gold table, with whether its newest refresh computed each month anew."""
    table = gold_table(lake, entity, name, lake.active_generation(spark, entity))
    newest = table.recomputed(spark, table.progress(spark)[0]).select("year", "month", F.lit(True).alias("anew"))
    rows = table.read(spark).join(newest, ["year", "month"], "left")
    return rows.withColumn("restated", F.coalesce("anew", F.lit(False))).drop("anew")


def repair_millisecond_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold once millisecond bookings are repaired, with how many repaired rows each month has."""
    lake = fresh_lake(spark, "repair")
    land_entity(spark, source_table(spark, source_dir, BOOKINGS), lake.landing(BOOKINGS))
    run_job(spark, lake, BOOKINGS)
    gold = repair_milliseconds(spark, lake)
    repaired = replacement_rows(spark, lake.silver(BOOKINGS))
    per_month = repaired.groupBy(year_of(F.col("created_at")).alias("year"), month_of(F.col("created_at")).alias("month"))
    counted = per_month.agg(F.count("*").alias("repaired_rows"))
    return gold.join(counted, ["year", "month"], "left").withColumn("repaired_rows", F.coalesce("repaired_rows", F.lit(0)).cast("long"))


# Monthly bookings by the instant meant: epoch values of 100,000,000,000 and more are milliseconds.
REPAIRED_BOOKINGS_SQL = """
WITH b AS (
  SELECT *, created_at >= 100000000000 AS repaired,
         make_timestamp(CASE WHEN created_at >= 100000000000 THEN created_at // 1000 ELSE created_at END * 1000000) AS meant
  FROM bookings WHERE created_at IS NOT NULL
)
SELECT CAST(year(meant) AS INT) AS year, CAST(month(meant) AS INT) AS month, count(booking_id) AS total_count,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE repaired) AS repaired_rows
FROM b GROUP BY 1, 2
"""
