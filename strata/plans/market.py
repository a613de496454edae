"""Marketplace analytics over current bookings, listings and destinations.

Every report aggregates before it joins where it can (bookings to listing
level, then listings to host level), so the join inputs shrink to one row per
listing or host; hot listings are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import lower_key
from strata.operators.incremental import Aggregate, GoldTable
from strata.operators.joins import left_join_keyed
from strata.operators.ranking import top_n
from strata.plans import gold as gold_plans
from strata.plans.bookings import (
    current_bookings_sql,
    current_from,
    dedup_bookings,
    enriched_bookings_sql,
    enriched_from,
)
from strata.plans.layers import fresh_lake, land_and_refine, shared_gold, source_table
from strata.plans.pipeline import gold as refresh_gold
from strata.plans.reviews import clean_reviews
from strata.sources.schemas import BIGINT, DOUBLE, INT, STRING, schema

BY_DESTINATION_SCHEMA = schema(
    ("year", INT), ("month", INT), ("destination_id", BIGINT), ("destination", STRING), ("bookings", BIGINT), ("revenue", DOUBLE)
)
# Lead-time buckets in days from booking to check-in: (label, lowest, highest).
LEAD_TIME_BUCKETS = [
    ("negative", None, -1),
    ("same_day", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181+", 181, None),
]


def _not_cancelled(status: Column) -> Column:
    return status.isNull() | (status != F.lit("cancelled"))


def _month(ts: Column) -> list[Column]:
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")]


def cancellation_rate(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("created_at").isNotNull())
    out = rows.groupBy(*_month(F.col("created_at"))).agg(
        F.count(F.lit(1)).alias("bookings"), F.count(F.when(F.col("status") == "cancelled", True)).alias("cancelled")
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))


def monthly_by_status(deduped: DataFrame) -> DataFrame:
    rows = deduped.where(F.col("created_at").isNotNull())
    return rows.groupBy(*_month(F.col("created_at")), "status").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue")
    )


def top_destinations(enriched: DataFrame, n: int = 5) -> DataFrame:
    rows = enriched.where(F.col("created_at").isNotNull() & F.col("destination_id").isNotNull())
    per = rows.groupBy(*_month(F.col("created_at")), "destination_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue")
    )
    ranked = top_n(per, ["year", "month"], [F.col("bookings").desc(), F.col("destination_id").asc()], n)
    return ranked.select("year", "month", "rank", "destination_id", "bookings", "revenue")


def top_listings(current: DataFrame, listings: DataFrame, n: int = 10) -> DataFrame:
    live = current.where(_not_cancelled(F.col("status")) & F.col("property_id").isNotNull())
    per_listing = live.groupBy("property_id").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("bookings")
    )
    placed = per_listing.where(F.col("revenue").isNotNull()).join(
        listings.where(F.col("destination_id").isNotNull()).select("property_id", "destination_id"), "property_id"
    )
    ranked = top_n(placed, ["destination_id"], [F.col("revenue").desc(), F.col("property_id").asc()], n)
    return ranked.select("destination_id", "rank", "property_id", "revenue", "bookings")


def lead_time_buckets(deduped: DataFrame) -> DataFrame:
    rows = deduped.where(F.col("created_at").isNotNull() & F.col("check_in").isNotNull())
    lead = F.datediff(F.col("check_in"), F.to_date(F.col("created_at")))
    bucket = None
    for label, low, high in LEAD_TIME_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lead >= low)
        if high is not None:
            cond = cond & (lead <= high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return rows.groupBy(F.year("created_at").cast("int").alias("year"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("total_amount").alias("avg_amount")
    )


def stay_lengths(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("destination_id").isNotNull() & (F.col("nights") > 0))
    return rows.groupBy("destination_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("nights").alias("avg_nights"),
        F.max("nights").cast("int").alias("max_nights"),
        F.avg(F.col("total_amount") / F.col("nights")).alias("avg_nightly_amount"),
    )


def occupancy(current: DataFrame) -> DataFrame:
    """Booked nights per listing and calendar month, stays split at month ends.

    Each stay is expanded to the months it touches (not to single nights), and
    the nights falling in each month are counted arithmetically.
    """
    stays = current.where(
        F.col("property_id").isNotNull()
        & F.col("check_in").isNotNull()
        & F.col("check_out").isNotNull()
        & (F.col("check_out") > F.col("check_in"))
        & _not_cancelled(F.col("status"))
    )
    first_month = F.trunc(F.col("check_in"), "month")
    last_month = F.trunc(F.date_sub(F.col("check_out"), 1), "month")
    months = stays.select(
        "property_id",
        "check_in",
        "check_out",
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    start = F.greatest(F.col("check_in"), F.col("m"))
    end = F.least(F.col("check_out"), F.add_months(F.col("m"), 1))
    nights = months.select("property_id", "m", F.datediff(end, start).alias("n"))
    per = nights.groupBy("property_id", "m").agg(F.sum("n").cast("long").alias("booked_nights"))
    return per.select(
        "property_id",
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        "booked_nights",
        (F.col("booked_nights") / F.dayofmonth(F.last_day(F.col("m")))).alias("occupancy"),
    )


def host_metrics(hosts: DataFrame, listings: DataFrame, current: DataFrame, reviews: DataFrame) -> DataFrame:
    owner = listings.where(F.col("host_id").isNotNull()).select("property_id", "host_id")
    listing_count = owner.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"))
    per_listing = (
        current.where(_not_cancelled(F.col("status")) & F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("_b"), F.sum("total_amount").alias("_rev"), F.count("total_amount").alias("_revn"))
    )
    booking_stats = per_listing.join(owner, "property_id").groupBy("host_id").agg(
        F.sum("_b").alias("bookings"),
        F.when(F.sum("_revn") > 0, F.sum("_rev")).alias("revenue"),
    )
    rated = (
        reviews.where(F.col("rating").isNotNull() & F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    review_stats = rated.join(owner, "property_id").groupBy("host_id").agg(
        (F.sum("_s") / F.sum("_n")).alias("avg_review_rating")
    )
    out = (
        hosts.select("host_id", F.col("rating").alias("host_rating"))
        .join(listing_count, "host_id", "left")
        .join(booking_stats, "host_id", "left")
        .join(review_stats, "host_id", "left")
    )
    return out.select(
        "host_id",
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"),
        "revenue",
        "avg_review_rating",
        "host_rating",
    )


def amenity_counts(listings: DataFrame) -> DataFrame:
    placed = listings.where(F.col("destination_id").isNotNull())
    totals = placed.groupBy("destination_id").agg(F.count(F.lit(1)).alias("_listings"))
    offered = (
        placed.select("property_id", "destination_id", F.explode("amenities").alias("a"))
        .select("property_id", "destination_id", lower_key(F.col("a")).alias("amenity"))
        .where(F.col("amenity").isNotNull() & (F.col("amenity") != ""))
        .distinct()
    )
    per = offered.groupBy("destination_id", "amenity").agg(F.count(F.lit(1)).alias("listings"))
    return per.join(totals, "destination_id").select(
        "destination_id", "amenity", "listings", (F.col("listings") / F.col("_listings")).alias("share")
    )


def seasonality(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("destination_id").isNotNull() & F.col("check_in").isNotNull())
    per = rows.groupBy("destination_id", F.month("check_in").cast("int").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("bookings")
    )
    dest = Window.partitionBy("destination_id")
    return per.withColumn("share", F.col("bookings") / F.sum("bookings").over(dest))


def country_mix(enriched: DataFrame) -> DataFrame:
    out = enriched.groupBy("destination_country", "guest_country").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue")
    )
    cross = F.when(
        F.col("destination_country").isNotNull() & F.col("guest_country").isNotNull(),
        F.col("destination_country") != F.col("guest_country"),
    )
    return out.withColumn("cross_border", cross)


def price_per_night(enriched: DataFrame) -> DataFrame:
    rows = enriched.where((F.col("nights") > 0) & F.col("total_amount").isNotNull() & F.col("check_in").isNotNull())
    ppn = F.col("total_amount") / F.col("nights")
    return rows.groupBy(
        lower_key(F.col("property_type")).alias("property_type"), F.year("check_in").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("bookings"), F.avg(ppn).alias("avg_price_per_night"), F.max(ppn).alias("max_price_per_night"))


def destination_rows(listings: DataFrame, destinations: DataFrame):
    """Silver bookings to deduplicated rows with their listing's destination."""
    places = listings.select("property_id", "destination_id")
    names = destinations.select("destination_id", "destination")

    def build(silver: DataFrame) -> DataFrame:
        deduped = dedup_bookings(silver)
        out = left_join_keyed(deduped, places, "property_id")
        return left_join_keyed(out, names, "destination_id")

    return build


def _destination_month_rows(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("created_at").isNotNull())
    return kept.select(*_month(F.col("created_at")), "destination_id", "destination", "total_amount")


def _destination_measures() -> list[Column]:
    return [F.max("destination").alias("destination"), F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").alias("revenue")]


def by_destination_aggregate(listings: DataFrame, destinations: DataFrame) -> Aggregate:
    """Bookings and revenue per month and destination over deduplicated bookings."""
    return Aggregate(
        keys=["year", "month", "destination_id"],
        schema=BY_DESTINATION_SCHEMA,
        rows=_destination_month_rows,
        measures=_destination_measures,
        entity_key="booking_id",
        entity_rows=destination_rows(listings, destinations),
    )


# ---------------------------------------------------------------- queries


def cancellation_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellation_rate(current_from(spark, source_dir))


def gold_monthly_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_by_status(dedup_bookings(source_table(spark, source_dir, "bookings")))


def top_destinations_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_destinations(enriched_from(spark, source_dir))


def top_listings_per_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_listings(current_from(spark, source_dir), source_table(spark, source_dir, "listings"))


def booking_lead_time_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return lead_time_buckets(dedup_bookings(source_table(spark, source_dir, "bookings")))


def stay_length_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_lengths(enriched_from(spark, source_dir))


def occupancy_nights_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy(current_from(spark, source_dir))


def host_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return host_metrics(
        source_table(spark, source_dir, "hosts"),
        source_table(spark, source_dir, "listings"),
        current_from(spark, source_dir),
        clean_reviews(source_table(spark, source_dir, "reviews")),
    )


def listing_amenity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return amenity_counts(source_table(spark, source_dir, "listings"))


def destination_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonality(enriched_from(spark, source_dir))


def guest_country_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_mix(enriched_from(spark, source_dir))


def price_per_night_by_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_per_night(enriched_from(spark, source_dir))


def gold_monthly_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and destination, refreshed incrementally as batches land."""
    lake = fresh_lake(spark, "by-destination")
    bookings = source_table(spark, source_dir, "bookings")
    spec = by_destination_aggregate(source_table(spark, source_dir, "listings"), source_table(spark, source_dir, "destinations"))
    batches = sorted(r[0] for r in bookings.select("landing_batch").distinct().collect())
    for step in [batches[i : i + 7] for i in range(0, len(batches), 7)]:
        land_and_refine(spark, bookings, lake, "bookings", step)
        refresh_gold(spark, lake, "bookings", "bookings_by_destination", spec=spec)
    table = GoldTable(lake.gold("bookings_by_destination"), spec.schema, spec.keys)
    return table.read(spark)


def gold_daily_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and revenue per UTC creation date, refreshed incrementally."""
    lake = fresh_lake(spark, "daily")
    bookings = source_table(spark, source_dir, "bookings")
    batches = sorted(r[0] for r in bookings.select("landing_batch").distinct().collect())
    half = len(batches) // 2
    for step in (batches[:half], batches[half:]):
        land_and_refine(spark, bookings, lake, "bookings", step)
        refresh_gold(spark, lake, "bookings", "bookings_daily", spec=gold_plans.DAILY)
    return GoldTable(lake.gold("bookings_daily"), gold_plans.DAILY.schema, gold_plans.DAILY.keys).read(spark)


def gold_yearly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_plans.yearly_rollup(shared_gold(spark, source_dir)).select("year", "months", "total_count", "total_revenue")


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_plans.revenue_growth(shared_gold(spark, source_dir))


def running_revenue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_plans.running_totals(shared_gold(spark, source_dir))


# Per booking month: bookings and those currently cancelled.
CANCELLATION_RATE_SQL = f"""
WITH {current_bookings_sql()}
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate
FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

# Per month and normalized status over de-duplicated bookings.
MONTHLY_BY_STATUS_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, status,
       count(*) AS bookings, sum(total_amount) AS revenue
FROM d WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

# Five destinations with most bookings per month.
TOP_DESTINATIONS_SQL = f"""
WITH {enriched_bookings_sql()},
per AS (
  SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, destination_id,
         count(*) AS bookings, sum(total_amount) AS revenue
  FROM e WHERE created_at IS NOT NULL AND destination_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY bookings DESC, destination_id) AS INT) AS rank FROM per)
SELECT year, month, rank, destination_id, bookings, revenue FROM r WHERE rank <= 5
"""

# Ten listings with most non-cancelled revenue per destination.
TOP_LISTINGS_SQL = f"""
WITH {current_bookings_sql()},
per AS (
  SELECT property_id, sum(total_amount) AS revenue, count(*) AS bookings
  FROM cur WHERE (status IS NULL OR status <> 'cancelled') AND property_id IS NOT NULL GROUP BY 1),
placed AS (
  SELECT l.destination_id, p.property_id, p.revenue, p.bookings
  FROM per p JOIN listings l ON l.property_id = p.property_id
  WHERE l.destination_id IS NOT NULL AND p.revenue IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY destination_id ORDER BY revenue DESC, property_id) AS INT) AS rank FROM placed)
SELECT destination_id, rank, property_id, revenue, bookings FROM r WHERE rank <= 10
"""

# Lead-time distribution per booking year.
LEAD_TIME_SQL = f"""
WITH {enriched_bookings_sql()},
x AS (SELECT *, date_diff('day', CAST(created_at AS DATE), check_in) AS lead FROM d
      WHERE created_at IS NOT NULL AND check_in IS NOT NULL)
SELECT CAST(year(created_at) AS INT) AS year,
       CASE WHEN lead < 0 THEN 'negative' WHEN lead = 0 THEN 'same_day' WHEN lead <= 7 THEN '1-7'
            WHEN lead <= 30 THEN '8-30' WHEN lead <= 90 THEN '31-90' WHEN lead <= 180 THEN '91-180'
            ELSE '181+' END AS bucket,
       count(*) AS bookings, avg(total_amount) AS avg_amount
FROM x GROUP BY 1, 2
"""

# Stays per destination: count, mean and longest nights, mean nightly amount.
STAY_LENGTH_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT destination_id, count(*) AS stays, avg(nights) AS avg_nights, CAST(max(nights) AS INT) AS max_nights,
       avg(total_amount / nights) AS avg_nightly_amount
FROM e WHERE destination_id IS NOT NULL AND nights > 0 GROUP BY 1
"""

# Booked nights per listing and month, stays split at month ends.
OCCUPANCY_SQL = f"""
WITH {current_bookings_sql()},
stays AS (
  SELECT property_id, check_in, check_out FROM cur
  WHERE property_id IS NOT NULL AND check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in
    AND (status IS NULL OR status <> 'cancelled')),
nights AS (
  SELECT property_id, CAST(date_trunc('month', night) AS DATE) AS m
  FROM stays, LATERAL (SELECT unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night))
SELECT property_id, CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, count(*) AS booked_nights,
       count(*) / day(last_day(m)) AS occupancy
FROM nights GROUP BY property_id, m
"""

# Amenities offered per destination and their share of its listings.
AMENITY_COUNTS_SQL = """
WITH placed AS (SELECT * FROM listings WHERE destination_id IS NOT NULL),
totals AS (SELECT destination_id, count(*) AS n FROM placed GROUP BY 1),
offered AS (
  SELECT DISTINCT property_id, destination_id, lower(regexp_replace(a, '^\\s+|\\s+$', '', 'g')) AS amenity
  FROM placed, LATERAL (SELECT unnest(amenities) AS a))
SELECT o.destination_id, amenity, count(*) AS listings, count(*) / max(t.n) AS share
FROM offered o JOIN totals t USING (destination_id)
WHERE amenity IS NOT NULL AND amenity <> '' GROUP BY 1, 2
"""

# Share of each destination's bookings by check-in month of year.
SEASONALITY_SQL = f"""
WITH {enriched_bookings_sql()},
per AS (SELECT destination_id, CAST(month(check_in) AS INT) AS month_of_year, count(*) AS bookings
        FROM e WHERE destination_id IS NOT NULL AND check_in IS NOT NULL GROUP BY 1, 2)
SELECT *, bookings / sum(bookings) OVER (PARTITION BY destination_id) AS share FROM per
"""

# Bookings by destination country and guest country.
COUNTRY_MIX_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT destination_country, guest_country, count(*) AS bookings, sum(total_amount) AS revenue,
       CASE WHEN destination_country IS NOT NULL AND guest_country IS NOT NULL
            THEN destination_country <> guest_country END AS cross_border
FROM e GROUP BY 1, 2
"""

# Nightly price by property type and check-in year.
PRICE_PER_NIGHT_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT lower(regexp_replace(property_type, '^\\s+|\\s+$', '', 'g')) AS property_type,
       CAST(year(check_in) AS INT) AS year, count(*) AS bookings,
       avg(total_amount / nights) AS avg_price_per_night, max(total_amount / nights) AS max_price_per_night
FROM e WHERE nights > 0 AND total_amount IS NOT NULL AND check_in IS NOT NULL GROUP BY 1, 2
"""

# Per host: listings, non-cancelled bookings and revenue, mean review rating.
HOST_PERFORMANCE_SQL = f"""
WITH {current_bookings_sql()},
r AS (
  SELECT DISTINCT review_id, property_id, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
  FROM reviews WHERE is_deleted IS NOT TRUE),
own AS (SELECT property_id, host_id FROM listings WHERE host_id IS NOT NULL),
lc AS (SELECT host_id, count(*) AS listings FROM own GROUP BY 1),
bk AS (SELECT o.host_id, count(*) AS bookings, sum(c.total_amount) AS revenue
       FROM cur c JOIN own o ON o.property_id = c.property_id
       WHERE c.status IS NULL OR c.status <> 'cancelled' GROUP BY 1),
rv AS (SELECT o.host_id, avg(r.rating) AS avg_review_rating
       FROM r JOIN own o ON o.property_id = r.property_id WHERE r.rating IS NOT NULL GROUP BY 1)
SELECT h.host_id, coalesce(lc.listings, 0) AS listings, coalesce(bk.bookings, 0) AS bookings, bk.revenue,
       rv.avg_review_rating, h.rating AS host_rating
FROM hosts h LEFT JOIN lc USING (host_id) LEFT JOIN bk USING (host_id) LEFT JOIN rv USING (host_id)
"""

# Monthly gold rolled up to years.
YEARLY_ROLLUP_SQL = f"""
WITH g AS ({gold_plans.MONTHLY_BOOKINGS_SQL})
SELECT year, count(*) AS months, CAST(sum(total_count) AS BIGINT) AS total_count, sum(total_revenue) AS total_revenue
FROM g GROUP BY 1
"""

# Month-over-month revenue change on the monthly gold table.
REVENUE_GROWTH_SQL = f"""
WITH g AS ({gold_plans.MONTHLY_BOOKINGS_SQL})
SELECT a.year, a.month, a.total_revenue, b.total_revenue AS prev_revenue,
       CASE WHEN b.total_revenue IS NOT NULL AND b.total_revenue <> 0 AND a.total_revenue IS NOT NULL
            THEN (a.total_revenue - b.total_revenue) / b.total_revenue END AS growth
FROM g a LEFT JOIN g b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

# Year-to-date count and revenue by month.
RUNNING_TOTAL_SQL = f"""
WITH g AS ({gold_plans.MONTHLY_BOOKINGS_SQL})
SELECT year, month,
       CAST(sum(total_count) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS ytd_count,
       sum(coalesce(total_revenue, 0)) OVER (PARTITION BY year ORDER BY month) AS ytd_revenue
FROM g
"""

# Count and revenue per UTC creation date over every landed row.
DAILY_BOOKINGS_SQL = """
SELECT CAST(make_timestamp(created_at * 1000000) AS DATE) AS day, count(booking_id) AS total_count,
       sum(total_amount) AS total_revenue
FROM bookings WHERE created_at IS NOT NULL GROUP BY 1
"""

# Count and revenue per month and destination over de-duplicated bookings.
MONTHLY_BY_DESTINATION_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, destination_id,
       max(destination) AS destination, count(*) AS bookings, sum(total_amount) AS revenue
FROM e WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""
