"""Payments: de-duplicated records, reconciliation against bookings, and
monthly and yearly payment metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import as_timestamp
from strata.functions.text import lower_key
from strata.operators.incremental import Aggregate, GoldTable, refresh
from strata.operators.latest import pick_per_key
from strata.plans.bookings import current_bookings_sql, current_from, dedup_bookings
from strata.plans.layers import fresh_lake, source_table
from strata.plans.pipeline import bronze, silver
from strata.sources.landing import land_entity
from strata.sources.schemas import BIGINT, DOUBLE, INT, STRING, schema

PAYMENT_COLUMNS = ["booking_id", "amount", "payment_method", "status", "paid_at"]
MONTHLY_PAYMENTS_SCHEMA = schema(
    ("year", INT), ("month", INT), ("payment_method", STRING), ("payments", BIGINT), ("refunds", BIGINT), ("net_amount", DOUBLE)
)
# A balance within this many currency units of zero is settled.
SETTLED_TOLERANCE = 0.01


def dedup_payments(payments: DataFrame) -> DataFrame:
    """One typed row per payment id: the copy from the smallest landing batch.

    Copies still tied give each column's greatest non-NULL value.  ``paid_at``
    (epoch seconds, or already a timestamp in silver) becomes a UTC timestamp;
    method and status are trimmed and lower-cased.
    """
    paid_at = as_timestamp(F.col("paid_at"), payments.schema["paid_at"].dataType.simpleString())
    typed = payments.select(
        "payment_id",
        "booking_id",
        "amount",
        lower_key(F.col("payment_method")).alias("payment_method"),
        lower_key(F.col("status")).alias("status"),
        paid_at.alias("paid_at"),
        "landing_batch",
    )
    return pick_per_key(
        typed,
        ["payment_id"],
        [-F.col("landing_batch")],
        PAYMENT_COLUMNS,
        extra=[F.min("landing_batch").cast("int").alias("first_batch"), F.count(F.lit(1)).alias("copies")],
    ).select("payment_id", *PAYMENT_COLUMNS, "first_batch", "copies")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per booking: completed amount, refunded amount (absolute), completed count."""
    usable = payments.where(F.col("booking_id").isNotNull() & F.col("amount").isNotNull())
    completed = F.col("status") == "completed"
    refunded = F.col("status") == "refunded"
    return usable.groupBy("booking_id").agg(
        F.sum(F.when(completed, F.col("amount")).otherwise(0.0)).alias("paid"),
        F.sum(F.when(refunded, F.abs(F.col("amount"))).otherwise(0.0)).alias("refunded"),
        F.count(F.when(completed, True)).alias("_completed"),
    )


def reconcile(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Booked amount against money received net of refunds, classified."""
    totals = payment_totals(payments)
    joined = current.select("booking_id", "total_amount", "status").join(totals, "booking_id", "left")
    paid = F.coalesce(F.col("paid"), F.lit(0.0))
    refunded = F.coalesce(F.col("refunded"), F.lit(0.0))
    net = paid - refunded
    balance = F.col("total_amount") - net
    state = (
        F.when(F.col("status") == "cancelled", "cancelled")
        .when(F.coalesce(F.col("_completed"), F.lit(0)) == 0, "unpaid")
        .when(balance.isNull(), "unknown")
        .when(F.abs(balance) <= SETTLED_TOLERANCE, "settled")
        .when(balance > SETTLED_TOLERANCE, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select(
        "booking_id",
        "total_amount",
        paid.alias("paid"),
        refunded.alias("refunded"),
        net.alias("net_paid"),
        balance.alias("balance"),
        state.alias("state"),
    )


def unpaid(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Confirmed or completed bookings with no completed payment."""
    paid_ids = payments.where((F.col("status") == "completed") & F.col("booking_id").isNotNull()).select("booking_id")
    due = current.where(F.col("status").isin("confirmed", "completed"))
    return due.join(paid_ids, "booking_id", "left_anti").select(
        "booking_id", "status", "total_amount", "created_at", "check_in"
    )


def _month(ts: Column) -> list[Column]:
    return [F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")]


def refund_rate(deduped_bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per booking month: paid bookings, those later refunded, the rate."""
    flags = payments.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.max(F.col("status") == "completed").alias("_paid"), F.max(F.col("status") == "refunded").alias("_refunded")
    )
    paid = deduped_bookings.where(F.col("created_at").isNotNull()).join(flags.where("_paid"), "booking_id")
    out = paid.groupBy(*_month(F.col("created_at"))).agg(
        F.count(F.lit(1)).alias("paid_bookings"), F.count(F.when(F.col("_refunded"), True)).alias("refunded_bookings")
    )
    return out.withColumn("refund_rate", F.col("refunded_bookings") / F.col("paid_bookings"))


def method_mix(payments: DataFrame) -> DataFrame:
    """Yearly share of completed amount by payment method."""
    done = payments.where((F.col("status") == "completed") & F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
    per = done.groupBy(F.year("paid_at").cast("int").alias("year"), "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    years = per.groupBy("year").agg(F.sum("amount").alias("_year_amount"))
    return per.join(years, "year").select(
        "year", "payment_method", "payments", "amount", F.try_divide(F.col("amount"), F.col("_year_amount")).alias("share")
    )


def failure_rate(payments: DataFrame) -> DataFrame:
    """Per method and year: attempts (not refunds), failures, failure rate."""
    tries = payments.where(F.col("paid_at").isNotNull() & (F.col("status") != "refunded"))
    out = tries.groupBy("payment_method", F.year("paid_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("status") == "failed", True)).alias("failed")
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("attempts"))


def _monthly_payment_rows(deduped: DataFrame) -> DataFrame:
    kept = deduped.where(F.col("paid_at").isNotNull() & F.col("status").isin("completed", "refunded"))
    return kept.select(*_month(F.col("paid_at")), "payment_method", "status", "amount")


def _monthly_payment_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("status") == "refunded", True)).alias("refunds"),
        F.sum("amount").alias("net_amount"),
    ]


# Net payments per month and method over de-duplicated payments.  A payment
# re-delivered later must count once, so groups are recomputed over the chosen
# copy of every payment id touched (see the entity path of the refresh).
MONTHLY_PAYMENTS = Aggregate(
    keys=["year", "month", "payment_method"],
    schema=MONTHLY_PAYMENTS_SCHEMA,
    rows=_monthly_payment_rows,
    measures=_monthly_payment_measures,
    entity_key="payment_id",
    entity_rows=dedup_payments,
)


# ---------------------------------------------------------------- queries


def _payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_payments(source_table(spark, source_dir, "payments"))


def payments_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _payments(spark, source_dir)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile(current_from(spark, source_dir), _payments(spark, source_dir))


def unpaid_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return unpaid(current_from(spark, source_dir), _payments(spark, source_dir))


def refund_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_rate(dedup_bookings(source_table(spark, source_dir, "bookings")), _payments(spark, source_dir))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return method_mix(_payments(spark, source_dir))


def payment_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return failure_rate(_payments(spark, source_dir))


def gold_monthly_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net payments per month and method, refreshed as payment batches land."""
    lake = fresh_lake(spark, "payments-monthly")
    payments = source_table(spark, source_dir, "payments")
    batches = sorted(r[0] for r in payments.select("landing_batch").distinct().collect())
    table = GoldTable(lake.gold("payments_monthly"), MONTHLY_PAYMENTS.schema, MONTHLY_PAYMENTS.keys)
    for step in [batches[i : i + 7] for i in range(0, len(batches), 7)]:
        land_entity(spark, payments, lake.landing("payments"), batches=step)
        bronze(spark, lake, "payments")
        silver(spark, lake, "payments")
        refresh(spark, lake.silver("payments"), table, MONTHLY_PAYMENTS)
    return table.read(spark)


# Payments de-duplicated by id: earliest batch, per-column max on ties.
PAYMENTS_DEDUP_SQL = """
WITH typed AS (
  SELECT payment_id, booking_id, amount,
         lower(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS payment_method,
         lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status,
         make_timestamp(CAST(trunc(paid_at) AS BIGINT) * 1000000) AS paid_at, landing_batch
  FROM payments),
ranked AS (SELECT *, rank() OVER (PARTITION BY payment_id ORDER BY landing_batch) AS r FROM typed)
SELECT payment_id,
       max(booking_id) FILTER (WHERE r = 1) AS booking_id,
       max(amount) FILTER (WHERE r = 1) AS amount,
       max(payment_method) FILTER (WHERE r = 1) AS payment_method,
       max(status) FILTER (WHERE r = 1) AS status,
       max(paid_at) FILTER (WHERE r = 1) AS paid_at,
       CAST(min(landing_batch) AS INT) AS first_batch,
       count(*) AS copies
FROM ranked GROUP BY payment_id
"""

# Net payments per UTC month and method over de-duplicated payments.
MONTHLY_PAYMENTS_SQL = f"""
WITH p AS ({PAYMENTS_DEDUP_SQL})
SELECT CAST(year(paid_at) AS INT) AS year, CAST(month(paid_at) AS INT) AS month, payment_method,
       count(*) AS payments, count(*) FILTER (WHERE status = 'refunded') AS refunds,
       sum(amount) AS net_amount
FROM p WHERE paid_at IS NOT NULL AND status IN ('completed', 'refunded')
GROUP BY 1, 2, 3
"""

# Yearly share of completed amount per method.
PAYMENT_METHOD_MIX_SQL = f"""
WITH p AS ({PAYMENTS_DEDUP_SQL}),
per AS (
  SELECT CAST(year(paid_at) AS INT) AS year, payment_method, count(*) AS payments, sum(amount) AS amount
  FROM p WHERE status = 'completed' AND paid_at IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT year, payment_method, payments, amount, amount / sum(amount) OVER (PARTITION BY year) AS share FROM per
"""

# Attempts and failures per method and year.
PAYMENT_FAILURE_RATE_SQL = f"""
WITH p AS ({PAYMENTS_DEDUP_SQL})
SELECT payment_method, CAST(year(paid_at) AS INT) AS year, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate
FROM p WHERE paid_at IS NOT NULL AND status <> 'refunded' GROUP BY 1, 2
"""


_TOTALS_SQL = f"""
p AS ({PAYMENTS_DEDUP_SQL}),
t AS (
  SELECT booking_id,
         sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END) AS paid,
         sum(CASE WHEN status = 'refunded' THEN abs(amount) ELSE 0 END) AS refunded,
         count(*) FILTER (WHERE status = 'completed') AS completed
  FROM p WHERE booking_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1)"""

# Booked amount against money received net of refunds, classified.
PAYMENT_RECONCILIATION_SQL = f"""
WITH {current_bookings_sql()}, {_TOTALS_SQL},
j AS (
  SELECT cur.booking_id, cur.total_amount, cur.status, coalesce(t.paid, 0) AS paid,
         coalesce(t.refunded, 0) AS refunded, coalesce(t.completed, 0) AS completed
  FROM cur LEFT JOIN t USING (booking_id))
SELECT booking_id, total_amount, paid, refunded, paid - refunded AS net_paid,
       total_amount - (paid - refunded) AS balance,
       CASE WHEN status = 'cancelled' THEN 'cancelled'
            WHEN completed = 0 THEN 'unpaid'
            WHEN total_amount IS NULL THEN 'unknown'
            WHEN abs(total_amount - (paid - refunded)) <= 0.01 THEN 'settled'
            WHEN total_amount - (paid - refunded) > 0.01 THEN 'underpaid'
            ELSE 'overpaid' END AS state
FROM j
"""

# Confirmed or completed bookings without a completed payment.
UNPAID_BOOKINGS_SQL = f"""
WITH {current_bookings_sql()}, p AS ({PAYMENTS_DEDUP_SQL})
SELECT booking_id, status, total_amount, created_at, check_in FROM cur
WHERE status IN ('confirmed', 'completed')
  AND booking_id NOT IN (SELECT booking_id FROM p WHERE status = 'completed' AND booking_id IS NOT NULL)
"""

# Paid bookings per booking month and those later refunded.
REFUND_RATE_SQL = f"""
WITH {current_bookings_sql()}, p AS ({PAYMENTS_DEDUP_SQL}),
f AS (SELECT booking_id, bool_or(status = 'completed') AS paid, bool_or(status = 'refunded') AS refunded
      FROM p WHERE booking_id IS NOT NULL GROUP BY 1)
SELECT CAST(year(d.created_at) AS INT) AS year, CAST(month(d.created_at) AS INT) AS month,
       count(*) AS paid_bookings, count(*) FILTER (WHERE f.refunded) AS refunded_bookings,
       count(*) FILTER (WHERE f.refunded) / count(*) AS refund_rate
FROM d JOIN f USING (booking_id) WHERE f.paid AND d.created_at IS NOT NULL GROUP BY 1, 2
"""
