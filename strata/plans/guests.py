"""Guest accounts and guest-level booking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalize_country, normalize_email, strip_whitespace
from strata.operators.latest import nulls_lowest, pick_per_key
from strata.plans.bookings import current_bookings_sql, current_from, dedup_bookings, enriched_bookings_sql
from strata.plans.layers import source_table


def standardize_users(users: DataFrame) -> DataFrame:
    """One row per user id (latest signup wins), with cleaned contact fields."""
    cleaned = users.select(
        "user_id",
        normalize_email(F.col("email")).alias("email"),
        strip_whitespace(F.col("name")).alias("name"),
        normalize_country(F.col("country")).alias("country"),
        "is_business",
        F.col("created_at").cast("timestamp").alias("created_at"),
    )
    return pick_per_key(
        cleaned, ["user_id"], [nulls_lowest(F.col("created_at"))], ["email", "name", "country", "is_business", "created_at"]
    )


def shared_mailboxes(users: DataFrame) -> DataFrame:
    """Normalized emails held by two or more distinct user ids."""
    pairs = users.select(normalize_email(F.col("email")).alias("email"), "user_id").where(
        F.col("email").isNotNull() & F.col("user_id").isNotNull()
    ).distinct()
    grouped = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("user_count"), F.sort_array(F.collect_list("user_id")).alias("user_ids")
    )
    return grouped.where(F.col("user_count") >= 2)


def lifetime_value(current: DataFrame) -> DataFrame:
    """Per guest: bookings, cancellations, non-cancelled revenue, first and last booking."""
    cancelled = F.col("status") == F.lit("cancelled")
    return (
        current.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count(F.when(cancelled, True)).alias("cancelled"),
            F.sum(F.when(~cancelled | F.col("status").isNull(), F.col("total_amount"))).alias("revenue"),
            F.min("created_at").alias("first_booking_at"),
            F.max("created_at").alias("last_booking_at"),
        )
    )


def repeat_guest_rate(deduped: DataFrame) -> DataFrame:
    """Per month: guests booking, those who had booked in an earlier month, the share."""
    rows = deduped.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    month_idx = (F.year("created_at") * 12 + F.month("created_at") - 1).alias("m")
    user_months = rows.select("user_id", month_idx).distinct()
    first = user_months.groupBy("user_id").agg(F.min("m").alias("first_m"))
    flagged = user_months.join(first, "user_id")
    per_month = flagged.groupBy("m").agg(
        F.count(F.lit(1)).alias("guests"), F.count(F.when(F.col("first_m") < F.col("m"), True)).alias("repeat_guests")
    )
    return per_month.select(
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "guests",
        "repeat_guests",
        (F.col("repeat_guests") / F.col("guests")).alias("repeat_rate"),
    )


# ---------------------------------------------------------------- queries


def users_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardize_users(source_table(spark, source_dir, "users")).select(
        "user_id", "email", "name", "country", "is_business", "created_at"
    )


def shared_email_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_mailboxes(source_table(spark, source_dir, "users"))


def guest_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime_value(current_from(spark, source_dir))


def repeat_guest_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_guest_rate(dedup_bookings(source_table(spark, source_dir, "bookings")))


# Guest accounts with trimmed, case-normalized contact fields.
USERS_CURRENT_SQL = """
SELECT user_id,
       nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email,
       regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       nullif(upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')), '') AS country,
       is_business, CAST(created_at AS TIMESTAMP) AS created_at
FROM users
"""

# Mailboxes shared by two or more accounts, ids ascending.
SHARED_EMAILS_SQL = """
WITH pairs AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, user_id
  FROM users WHERE email IS NOT NULL AND user_id IS NOT NULL)
SELECT email, count(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM pairs WHERE email <> '' GROUP BY email HAVING count(*) >= 2
"""


# Per guest over current bookings: counts, non-cancelled revenue, first and last.
GUEST_LIFETIME_VALUE_SQL = f"""
WITH {current_bookings_sql()}
SELECT user_id, count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       sum(total_amount) FILTER (WHERE status IS NULL OR status <> 'cancelled') AS revenue,
       min(created_at) AS first_booking_at, max(created_at) AS last_booking_at
FROM cur WHERE user_id IS NOT NULL GROUP BY 1
"""

# Per month: distinct guests and those who booked in an earlier month.
REPEAT_GUEST_RATE_SQL = f"""
WITH {enriched_bookings_sql()},
um AS (SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM d
       WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS first_m FROM um GROUP BY 1)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, count(*) AS guests,
       count(*) FILTER (WHERE first_m < m) AS repeat_guests,
       count(*) FILTER (WHERE first_m < m) / count(*) AS repeat_rate
FROM um JOIN f USING (user_id) GROUP BY m
"""
