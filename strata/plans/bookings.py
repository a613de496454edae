"""Current bookings: de-duplicated, updated, historized and enriched.

* ``dedup_bookings`` – one row per booking id from every landed copy;
* ``apply_updates`` – the latest status, amount and dates from change records;
* ``status_history`` – each booking's status as validity intervals;
* ``enrich_bookings`` – the booking joined with its guest, listing and place.

Values are typed by the silver rules (epoch seconds to timestamps, date text
by the silver date rule) and statuses are trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.refine import convert_types
from strata.functions.text import lower_key, upper_key
from strata.operators.joins import left_join_keyed
from strata.operators.latest import last_non_null, nulls_lowest, pick_per_key
from strata.plans.layers import source_table

BOOKING_COLUMNS = [
    "booking_id",
    "user_id",
    "property_id",
    "check_in",
    "check_out",
    "guests_count",
    "total_amount",
    "status",
    "created_at",
    "updated_at",
]
UPDATE_FIELDS = ["status", "total_amount", "check_in", "check_out"]


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with silver types: timestamps, dates, BIGINT guests."""
    typed = convert_types(bookings)
    return typed.withColumn("guests_count", F.col("guests_count").cast("long"))


def dedup_bookings(bookings: DataFrame) -> DataFrame:
    """One row per non-NULL booking id.

    The chosen copy has the greatest ``updated_at`` (NULL lowest), then the
    smallest landing batch; copies still tied give each column's greatest
    non-NULL value.  ``first_batch`` and ``copies`` describe all copies.
    """
    rows = typed_bookings(bookings).where(F.col("booking_id").isNotNull()).withColumn("status", lower_key(F.col("status")))
    rank = [nulls_lowest(F.col("updated_at")), -F.col("landing_batch")]
    return pick_per_key(
        rows,
        ["booking_id"],
        rank,
        BOOKING_COLUMNS[1:],
        extra=[
            F.min("landing_batch").cast("int").alias("first_batch"),
            F.count(F.lit(1)).alias("copies"),
        ],
    ).select("booking_id", *BOOKING_COLUMNS[1:], "first_batch", "copies")


def typed_updates(updates: DataFrame) -> DataFrame:
    """Change records with a booking id and a time, one per update id."""
    typed = convert_types(updates).withColumn("status", lower_key(F.col("status")))
    usable = typed.where(F.col("booking_id").isNotNull() & F.col("updated_at").isNotNull())
    # Rows equal in update_id are copies of one record: keep one of each.
    cols = [c for c in usable.columns if c != "update_id"]
    return usable.groupBy("update_id").agg(*[F.max(c).alias(c) for c in cols])


def update_summary(updates: DataFrame) -> DataFrame:
    """Per booking: last non-NULL value of each field, last time, update count."""
    order = [F.col("updated_at"), F.col("update_id")]
    fields = last_non_null(updates, ["booking_id"], order, UPDATE_FIELDS)
    counts = updates.groupBy("booking_id").agg(
        F.max("updated_at").alias("_last_update_at"), F.count(F.lit(1)).alias("update_count")
    )
    return fields.join(counts, "booking_id")


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``current`` bookings with each field replaced by its latest update.

    Updates for unknown booking ids create no row.  The result depends only on
    the set of updates, so replaying them, or landing old ones late, gives the
    same rows.
    """
    summary = update_summary(typed_updates(updates)).select(
        "booking_id",
        *[F.col(c).alias(f"_u_{c}") for c in UPDATE_FIELDS],
        "_last_update_at",
        "update_count",
    )
    joined = current.join(summary, "booking_id", "left")
    replaced = {c: F.coalesce(F.col(f"_u_{c}"), F.col(c)) for c in UPDATE_FIELDS}
    replaced["last_updated_at"] = F.greatest(F.col("updated_at"), F.col("_last_update_at"))
    replaced["update_count"] = F.coalesce(F.col("update_count"), F.lit(0)).cast("long")
    return joined.withColumns(replaced).drop(*[f"_u_{c}" for c in UPDATE_FIELDS], "_last_update_at")


def current_bookings(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """De-duplicated bookings with their change records applied."""
    return apply_updates(dedup_bookings(bookings), updates)


def status_history(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Status validity intervals per booking.

    The first interval starts at ``created_at`` with the booking's status;
    each later status change starts another.  An event repeating the status in
    force starts nothing.  Updates sharing a time count only the greatest
    update id.
    """
    base = dedup_bookings(bookings).where(F.col("created_at").isNotNull())
    first = base.select("booking_id", "status", F.col("created_at").alias("at"), F.lit(0).alias("_seq"), F.lit(0).cast("long").alias("_uid"))
    changes = typed_updates(updates).where(F.col("status").isNotNull())
    changes = pick_per_key(changes, ["booking_id", "updated_at"], [F.col("update_id")], ["status", "update_id"])
    changes = changes.join(base.select("booking_id"), "booking_id", "left_semi").select(
        "booking_id", "status", F.col("updated_at").alias("at"), F.lit(1).alias("_seq"), F.col("update_id").alias("_uid")
    )
    events = first.unionByName(changes)
    by_time = Window.partitionBy("booking_id").orderBy("at", "_seq", "_uid")
    starts = events.withColumn("_prev", F.lag("status").over(by_time)).withColumn("_n", F.row_number().over(by_time))
    starts = starts.where((F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("_prev")))
    nxt = Window.partitionBy("booking_id").orderBy("at", "_seq", "_uid")
    valid_to = F.lead("at").over(nxt)
    return starts.select(
        "booking_id",
        "status",
        F.col("at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def enrich_bookings(deduped: DataFrame, users: DataFrame, listings: DataFrame, destinations: DataFrame) -> DataFrame:
    """Each booking with guest, listing, host and destination attributes.

    Left joins keep every booking; a missing match gives NULLs.  Rows with a
    NULL join key are spread over the shuffle instead of all landing in one task.
    """
    guests = users.select("user_id", upper_key(F.col("country")).alias("guest_country"))
    places = listings.select("property_id", "host_id", "destination_id", "property_type")
    names = destinations.select(
        "destination_id", "destination", F.col("country").alias("destination_country")
    )
    out = left_join_keyed(deduped, guests, "user_id")
    out = left_join_keyed(out, places, "property_id")
    out = left_join_keyed(out, names, "destination_id")
    nights = F.datediff(F.col("check_out"), F.col("check_in"))
    return out.select(
        "booking_id",
        "user_id",
        "property_id",
        "host_id",
        "destination_id",
        "destination",
        "destination_country",
        "guest_country",
        "property_type",
        "check_in",
        nights.cast("int").alias("nights"),
        "total_amount",
        "status",
        "created_at",
        "check_out",
        "updated_at",
        "first_batch",
    )


# ---------------------------------------------------------------- queries


def bookings_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per booking id from all landed copies."""
    return dedup_bookings(source_table(spark, source_dir, "bookings"))


def bookings_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_history(source_table(spark, source_dir, "bookings"), source_table(spark, source_dir, "booking_updates"))


def enriched_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_bookings(
        dedup_bookings(source_table(spark, source_dir, "bookings")),
        source_table(spark, source_dir, "users"),
        source_table(spark, source_dir, "listings"),
        source_table(spark, source_dir, "destinations"),
    )


def current_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_bookings(source_table(spark, source_dir, "bookings"), source_table(spark, source_dir, "booking_updates"))


def bookings_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each booking joined with its guest, listing, host and destination."""
    return enriched_from(spark, source_dir).select(
        "booking_id",
        "user_id",
        "property_id",
        "host_id",
        "destination_id",
        "destination",
        "destination_country",
        "guest_country",
        "property_type",
        "check_in",
        "nights",
        "total_amount",
        "status",
        "created_at",
    )


def month_columns(ts: Column) -> list[Column]:
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")]


def date_rule_sql(c: str) -> str:
    """The silver date rule in DuckDB SQL, for the reference queries."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}([T ].*)?$') "
        f"THEN CAST(try_strptime(regexp_extract({t}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '%Y-%m-%d') AS DATE) END"
    )


def _typed_bookings_sql() -> str:
    return f"""
    SELECT booking_id, user_id, property_id,
           {date_rule_sql('check_in')} AS check_in, {date_rule_sql('check_out')} AS check_out,
           CAST(guests_count AS BIGINT) AS guests_count, total_amount,
           lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
           make_timestamp(created_at * 1000000) AS created_at,
           make_timestamp(updated_at * 1000000) AS updated_at, landing_batch
    FROM bookings WHERE booking_id IS NOT NULL"""


# One row per booking id: newest update, then earliest batch, per-column max on ties.
BOOKINGS_DEDUP_SQL = f"""
WITH typed AS ({_typed_bookings_sql()}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, landing_batch ASC) AS r
  FROM typed)
SELECT booking_id,
       max(user_id) FILTER (WHERE r = 1) AS user_id,
       max(property_id) FILTER (WHERE r = 1) AS property_id,
       max(check_in) FILTER (WHERE r = 1) AS check_in,
       max(check_out) FILTER (WHERE r = 1) AS check_out,
       max(guests_count) FILTER (WHERE r = 1) AS guests_count,
       max(total_amount) FILTER (WHERE r = 1) AS total_amount,
       max(status) FILTER (WHERE r = 1) AS status,
       max(created_at) FILTER (WHERE r = 1) AS created_at,
       max(updated_at) FILTER (WHERE r = 1) AS updated_at,
       CAST(min(landing_batch) AS INT) AS first_batch,
       count(*) AS copies
FROM ranked GROUP BY booking_id
"""


_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def current_bookings_sql() -> str:
    return f"""
    d AS ({BOOKINGS_DEDUP_SQL}),
    u AS (
      SELECT DISTINCT update_id, booking_id, lower({_TRIM.format(c='status')}) AS status, total_amount,
             {date_rule_sql('check_in')} AS check_in, {date_rule_sql('check_out')} AS check_out,
             make_timestamp(updated_at * 1000000) AS updated_at
      FROM booking_updates WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL),
    s AS (
      SELECT booking_id,
             arg_max(status, [epoch_us(updated_at), update_id]) FILTER (WHERE status IS NOT NULL) AS u_status,
             arg_max(total_amount, [epoch_us(updated_at), update_id]) FILTER (WHERE total_amount IS NOT NULL) AS u_amount,
             arg_max(check_in, [epoch_us(updated_at), update_id]) FILTER (WHERE check_in IS NOT NULL) AS u_check_in,
             arg_max(check_out, [epoch_us(updated_at), update_id]) FILTER (WHERE check_out IS NOT NULL) AS u_check_out,
             max(updated_at) AS last_update, count(*) AS update_count
      FROM u GROUP BY booking_id),
    cur AS (
      SELECT d.booking_id, d.user_id, d.property_id,
             coalesce(s.u_check_in, d.check_in) AS check_in, coalesce(s.u_check_out, d.check_out) AS check_out,
             d.guests_count, coalesce(s.u_amount, d.total_amount) AS total_amount,
             coalesce(s.u_status, d.status) AS status, d.created_at, d.updated_at,
             greatest(d.updated_at, s.last_update) AS last_updated_at,
             coalesce(s.update_count, 0) AS update_count
      FROM d LEFT JOIN s USING (booking_id))"""


def enriched_bookings_sql() -> str:
    return f"""
    d AS ({BOOKINGS_DEDUP_SQL}),
    e AS (
      SELECT d.booking_id, d.user_id, d.property_id, l.host_id, l.destination_id, ds.destination,
             ds.country AS destination_country, upper({_TRIM.format(c='u.country')}) AS guest_country,
             l.property_type, d.check_in, CAST(date_diff('day', d.check_in, d.check_out) AS INT) AS nights,
             d.total_amount, d.status, d.created_at
      FROM d LEFT JOIN users u ON u.user_id = d.user_id
             LEFT JOIN listings l ON l.property_id = d.property_id
             LEFT JOIN destinations ds ON ds.destination_id = l.destination_id)"""


# Each booking with guest country, listing, host and destination.
BOOKINGS_ENRICHED_SQL = f"""
WITH {enriched_bookings_sql()}
SELECT * FROM e
"""

# Status validity intervals from the first status and later status changes.
BOOKINGS_STATUS_HISTORY_SQL = f"""
WITH d AS ({BOOKINGS_DEDUP_SQL}),
u AS (
  SELECT DISTINCT update_id, booking_id, lower({_TRIM.format(c='status')}) AS status,
         make_timestamp(updated_at * 1000000) AS updated_at
  FROM booking_updates WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL),
last_at AS (SELECT booking_id, updated_at, arg_max(status, update_id) AS status, max(update_id) AS uid FROM u GROUP BY 1, 2),
ev AS (
  SELECT booking_id, status, created_at AS ts, 0 AS seq, 0 AS uid FROM d WHERE created_at IS NOT NULL
  UNION ALL
  SELECT l.booking_id, l.status, l.updated_at, 1, l.uid FROM last_at l
  WHERE l.booking_id IN (SELECT booking_id FROM d WHERE created_at IS NOT NULL)),
marked AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS n FROM ev
  WINDOW w AS (PARTITION BY booking_id ORDER BY ts, seq, uid)),
starts AS (SELECT * FROM marked WHERE n = 1 OR status IS DISTINCT FROM prev)
SELECT booking_id, status, ts AS valid_from,
       lead(ts) OVER (PARTITION BY booking_id ORDER BY ts, seq, uid) AS valid_to,
       lead(ts) OVER (PARTITION BY booking_id ORDER BY ts, seq, uid) IS NULL AS is_current
FROM starts
"""
