"""Stays at listings: where they overlap, and what they earn per month of stay.

A stay occupies every night from check-in to the day before check-out.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.plans.bookings import current_bookings_sql, current_from
from strata.plans.booking_state import BookingState
from strata.plans.layers import fresh_lake, land_and_refine, source_table
from strata.sources.lake import Lake
from strata.sources.paths import partition_values
from strata.streaming.silver import latest_version, newest_correction, read_silver

MONEY = DecimalType(38, 10)  # exact sums, so that an amount taken back leaves no trace


def stays_of(current: DataFrame) -> DataFrame:
    """Current bookings that are stays: not cancelled, with check-out after check-in."""
    return current.where((F.col("check_out") > F.col("check_in")) & F.coalesce(F.col("status") != "cancelled", F.lit(True)))


def double_booked(stays: DataFrame) -> DataFrame:
    """Stays that share a night with another stay at their ``property_id``.

    ``overlapping_stays`` counts the other stays, ``contested_nights`` the nights shared.

    Stays are never paired.  Per listing and day, arrivals and departures are counted, and
    running totals over the days tell how many stays had begun or ended by then.  A stay
    overlaps all that begin before it ends, less those that end before it begins.  So a
    listing with any number of stays has one row per day at most.
    """
    at = lambda day, came, left: stays.select("property_id", F.col(day).alias("day"), F.lit(came).alias("came"), F.lit(left).alias("left"))
    days = at("check_in", 1, 0).unionByName(at("check_out", 0, 1))
    days = days.where("property_id is not null").groupBy("property_id", "day").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    by_day = Window.partitionBy("property_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    there = F.sum("came").over(by_day) - F.sum("left").over(by_day)
    shared = F.when(there > 1, F.datediff(F.lead("day").over(by_day), "day")).otherwise(0)
    days = days.withColumns({"begun": F.coalesce(F.sum("came").over(before), F.lit(0)), "ended": F.sum("left").over(by_day), "shared": shared})
    days = days.withColumn("shared", F.coalesce(F.sum("shared").over(before), F.lit(0))).select("property_id", "day", "begun", "ended", "shared")

    arrival = days.select("property_id", F.col("day").alias("check_in"), "ended", F.col("shared").alias("shared_before"))
    departure = days.select("property_id", F.col("day").alias("check_out"), "begun", "shared")
    found = stays.join(arrival, ["property_id", "check_in"]).join(departure, ["property_id", "check_out"])
    return found.select(
        "booking_id", "property_id", "check_in", "check_out",
        (F.col("begun") - F.col("ended") - 1).alias("overlapping_stays"),
        (F.col("shared") - F.col("shared_before")).alias("contested_nights"),
    ).where("overlapping_stays > 0")


def double_booked_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stays that overlap another stay at the same listing."""
    return double_booked(stays_of(current_from(spark, source_dir)))


def earned_per_month(current: DataFrame) -> DataFrame:
    """(booking_id, year, month, nights, earned): a stay's amount, spread evenly over its nights."""
    stays = stays_of(current).where("total_amount is not null")
    months = F.sequence(F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"), F.expr("interval 1 month"))
    spread = stays.select("*", F.explode(months).alias("first"))
    nights = F.datediff(F.least("check_out", F.add_months("first", 1)), F.greatest("check_in", "first"))
    earned = F.col("total_amount") / F.datediff("check_out", "check_in") * nights
    return spread.select(
        "booking_id", F.year("first").alias("year"), F.month("first").alias("month"),
        nights.cast("long").alias("nights"), earned.cast(MONEY).alias("earned"),
    )


class EarnedRevenue:
    """Revenue per month of stay, kept current from silver bookings and their change records.

    Each refresh merges the rows landed since the last one into the state of their bookings,
    takes back what those bookings had earned so far, and adds what they earn now.  Other
    bookings are not computed again.  Progress is recorded last, so a refresh that stops
    halfway is done anew.  Corrections to silver take rows back, which the state cannot
    follow, so they start it from the beginning.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.silver = [lake.silver(e, lake.active_generation(spark, e)) for e in ("bookings", "booking_updates")]
        basis = "-".join(f"{folder.split('/')[-2]}c{newest_correction(spark, folder)}" for folder in self.silver)
        self.path = f"{lake.output('earned_revenue')}/{basis}"
        self.state = BookingState(spark, f"{self.path}/bookings")

    def _progress(self) -> tuple[int, list[int]]:
        """(number of refreshes, newest commits of bookings and updates they cover)."""
        runs = [int(n) for n in partition_values(self.spark, f"{self.path}/log", "run")]
        if not runs:
            return 0, [-1, -1]
        return max(runs), list(self.spark.read.parquet(f"{self.path}/log/run={max(runs)}").first())

    def _months(self, run: int) -> DataFrame:
        schema = f"year int, month int, bookings long, nights long, earned {MONEY.simpleString()}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/months/run={run}") if run else self.spark.createDataFrame([], schema)

    def refresh(self) -> bool:
        """Take in all newer silver commits; returns whether there were any."""
        run, done = self._progress()
        newest = [-1 if (v := latest_version(self.spark, folder)) is None else v for folder in self.silver]
        if newest == done:
            return False
        bookings, updates = (
            read_silver(self.spark, folder, version).where(F.col("commit_version") > covered)
            for folder, version, covered in zip(self.silver, newest, done)
        )
        before, after = self.state.merge(run + 1, bookings, updates)
        earned = [earned_per_month(rows).select("*", F.lit(sign).alias("bookings")) for rows, sign in ((before, -1), (after, 1))]
        changes = earned[0].withColumns({"nights": -F.col("nights"), "earned": -F.col("earned")}).unionByName(earned[1]).drop("booking_id")
        months = self._months(run).unionByName(changes.withColumn("earned", F.col("earned").cast(MONEY))).groupBy("year", "month")
        totals = [F.sum(c).cast(kind).alias(c) for c, kind in (("bookings", "long"), ("nights", "long"), ("earned", MONEY))]
        months.agg(*totals).where("nights > 0").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/months/run={run + 1}")
        log = self.spark.createDataFrame([tuple(newest)], "bookings long, updates long")
        log.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/run={run + 1}")
        return True

    def read(self) -> DataFrame:
        return self._months(self._progress()[0]).withColumn("earned_revenue", F.col("earned").cast("double")).drop("earned")


def earned_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month of stay, refreshed after every landing batch of bookings and change records."""
    lake = fresh_lake(spark, "earned")
    sources = {entity: source_table(spark, source_dir, entity) for entity in ("bookings", "booking_updates")}
    landed = {entity: {r[0] for r in rows.select("landing_batch").distinct().collect()} for entity, rows in sources.items()}
    with ThreadPoolExecutor(len(sources)) as pool:
        for batch in sorted(set().union(*landed.values())):
            due = [entity for entity in sources if batch in landed[entity]]
            list(pool.map(lambda entity: land_and_refine(spark, sources[entity], lake, entity, [batch]), due))
            EarnedRevenue(spark, lake).refresh()
    return EarnedRevenue(spark, lake).read()


# Stays by comparing each with every other one at its listing, and each of its nights.
DOUBLE_BOOKED_SQL = f"""
WITH {current_bookings_sql()},
stays AS (
  SELECT booking_id, property_id, check_in, check_out FROM cur
  WHERE property_id IS NOT NULL AND check_out > check_in AND (status IS NULL OR status <> 'cancelled')),
pairs AS (
  SELECT a.booking_id, count(*) AS overlapping_stays
  FROM stays a JOIN stays b ON a.property_id = b.property_id AND a.booking_id <> b.booking_id
   AND b.check_in < a.check_out AND a.check_in < b.check_out
  GROUP BY 1),
nights AS (
  SELECT booking_id, property_id, night
  FROM stays, LATERAL (SELECT unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night)),
busy AS (SELECT property_id, night FROM nights GROUP BY 1, 2 HAVING count(*) > 1),
contested AS (SELECT booking_id, count(*) AS contested_nights FROM nights JOIN busy USING (property_id, night) GROUP BY 1)
SELECT booking_id, property_id, check_in, check_out, overlapping_stays, contested_nights
FROM stays JOIN pairs USING (booking_id) JOIN contested USING (booking_id)
"""

# Amounts of current stays, night by night, summed per calendar month.
EARNED_REVENUE_SQL = f"""
WITH {current_bookings_sql()},
nights AS (
  SELECT booking_id, CAST(night AS DATE) AS night, total_amount / (check_out - check_in) AS earned
  FROM cur, LATERAL (SELECT unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night)
  WHERE check_out > check_in AND total_amount IS NOT NULL AND (status IS NULL OR status <> 'cancelled'))
SELECT CAST(year(night) AS INT) AS year, CAST(month(night) AS INT) AS month,
       count(DISTINCT booking_id) AS bookings, count(*) AS nights, sum(earned) AS earned_revenue
FROM nights GROUP BY 1, 2
"""
