"""The current state of every booking, kept as parts that merge in any order.

For each column a part holds the greatest pair of rank and value, so merging takes the
greatest again.  The order in which copies and change records land, repeats among them,
and how they are split into runs therefore make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.refine import convert_types
from strata.functions.text import lower_key
from strata.operators.joins import rows_with_keys
from strata.operators.latest import nulls_lowest
from strata.plans.bookings import BOOKING_COLUMNS, UPDATE_FIELDS, current_bookings_sql, typed_bookings
from strata.plans.layers import fresh_lake, source_table
from strata.sources.paths import partition_values

OWN = BOOKING_COLUMNS[1:]


def _ranked(column: str, *rank: Column) -> Column:
    """A value with its rank; among equal ranks NULL is lowest."""
    return F.struct(*[r.alias(f"r{i}") for i, r in enumerate(rank)], F.col(column).isNotNull().alias("present"), F.col(column).alias("value"))


def booking_parts(bookings: DataFrame) -> DataFrame:
    """Typed booking rows as parts: newest first, then the earliest landing batch."""
    rows = bookings.where("booking_id is not null").withColumn("status", lower_key(F.col("status")))
    rank = [nulls_lowest(F.col("updated_at")), -F.col("landing_batch").cast("long")]
    return rows.select("booking_id", *[_ranked(c, *rank).alias(c) for c in OWN])


def update_parts(updates: DataFrame) -> DataFrame:
    """Typed change records as parts; only fields that a record changes count."""
    rows = updates.where("booking_id is not null and updated_at is not null").withColumn("status", lower_key(F.col("status")))
    changed = lambda c: F.when(F.col(c).isNotNull(), _ranked(c, F.col("updated_at"), F.col("update_id")))
    return rows.select("booking_id", *[changed(c).alias(f"new_{c}") for c in UPDATE_FIELDS])


def merged(parts: DataFrame) -> DataFrame:
    """One part per booking."""
    return parts.groupBy("booking_id").agg(*[F.max(c).alias(c) for c in parts.columns if c != "booking_id"])


def current(parts: DataFrame) -> DataFrame:
    """Bookings as their merged parts have them; change records without a booking wait."""
    value = lambda c: F.coalesce(f"new_{c}.value", f"{c}.value") if c in UPDATE_FIELDS else F.col(f"{c}.value")
    return parts.where(F.col("status").isNotNull()).select("booking_id", *[value(c).alias(c) for c in OWN if c in parts.columns])


def _packed(parts: DataFrame) -> DataFrame:
    """Merged parts with the rank of their booking row kept once."""
    rank = [F.col(f"status.{r}").alias(r) for r in ("r0", "r1")]
    return parts.select("booking_id", *rank, *[F.col(f"{c}.value").alias(c) for c in UPDATE_FIELDS], *[f"new_{c}" for c in UPDATE_FIELDS])


def _unpacked(stored: DataFrame) -> DataFrame:
    """Parts from :func:`_packed`; those of change records alone have no booking row."""
    own = [F.when(F.col("r0").isNotNull(), _ranked(c, F.col("r0"), F.col("r1"))).alias(c) for c in UPDATE_FIELDS]
    return stored.select("booking_id", *own, *[f"new_{c}" for c in UPDATE_FIELDS])


class BookingState:
    """Parts in a folder, one set per run, of the fields that change records can change.

    All fields of a merged booking row have the same rank, so it is stored once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, runs: list[int], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/run={n}" for n in runs])

    def merge(self, run: int, bookings: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add newly landed rows as run ``run``; returns their bookings as they were before it and as they are now.

        A run that is repeated replaces its own parts."""
        landed = booking_parts(bookings).select("booking_id", *UPDATE_FIELDS)
        stored = _packed(merged(landed.unionByName(update_parts(updates), allowMissingColumns=True)))
        stored.write.mode("overwrite").parquet(f"{self.path}/run={run}")
        new = self._read([run], stored.schema)
        earlier = [n for n in map(int, partition_values(self.spark, self.path, "run")) if n < run]
        if not earlier:
            return current(_unpacked(new.limit(0))), current(_unpacked(new))
        old = merged(_unpacked(rows_with_keys(self._read(earlier, stored.schema), new, "booking_id")))
        # Both sides have one part per booking, so the new parts needn't be grouped again.
        both = _unpacked(new).join(old.select("booking_id", F.struct("*").alias("old")), "booking_id", "left")
        now = both.select("booking_id", *[F.greatest(c, f"old.{c}").alias(c) for c in old.columns if c != "booking_id"])
        return current(old), current(now)


class CurrentBookings:
    """A table with one row per booking, into which landed rows are upserted.

    A run writes one part for each booking that it touches, and the ids of the change records
    that it applied; nothing else is rewritten.  Reading merges the parts.  Each field keeps the
    time and id of the record that set it, so a late record never replaces a newer value, and
    a record that is applied again changes nothing and is counted once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def upsert(self, run: int, rows: DataFrame) -> None:
        """Add typed bookings or typed change records (those with an ``update_id``) as run ``run``.

        A run that is repeated replaces its own parts."""
        changes = "update_id" in rows.columns
        parts = update_parts(rows) if changes else booking_parts(rows)
        merged(parts).write.mode("overwrite").parquet(f"{self.path}/{'changed' if changes else 'landed'}/run={run}")
        if changes:
            applied = rows.where("booking_id is not null and updated_at is not null").select("booking_id", "update_id", "updated_at")
            applied.distinct().write.mode("overwrite").parquet(f"{self.path}/applied/run={run}")

    def _read(self, kind: str) -> DataFrame | None:
        runs = partition_values(self.spark, f"{self.path}/{kind}", "run")
        return self.spark.read.parquet(*[f"{self.path}/{kind}/run={n}" for n in runs]) if runs else None

    def read(self) -> DataFrame:
        """Current bookings with ``last_updated_at`` and ``update_count``; change records without a booking wait.
        There is no table before the first bookings have landed."""
        landed, changed = self._read("landed"), self._read("changed")
        if changed is None:
            counted = landed.select("booking_id").limit(0).selectExpr("booking_id", "timestamp(null) as last_change", "0L as update_count")
            changed = landed.select("booking_id").limit(0).select("booking_id", *[F.lit(None).cast(_part_type(landed, c)).alias(f"new_{c}") for c in UPDATE_FIELDS])
        else:
            each = self._read("applied").repartition("booking_id").groupBy("booking_id", "update_id").agg(F.max("updated_at").alias("at"))
            counted = each.groupBy("booking_id").agg(F.max("at").alias("last_change"), F.count("*").alias("update_count"))
        rows = current(merged(landed.unionByName(changed, allowMissingColumns=True)))
        return rows.join(counted, "booking_id", "left").select(
            *rows.columns,
            F.greatest("updated_at", "last_change").alias("last_updated_at"),
            F.coalesce("update_count", F.lit(0)).cast("long").alias("update_count"),
        )


def _part_type(parts: DataFrame, column: str) -> str:
    return parts.schema[column].dataType.simpleString()


def bookings_apply_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert change records into a table of current bookings."""
    table = CurrentBookings(spark, f"{fresh_lake(spark, 'current-bookings').root}/current_bookings")
    table.upsert(1, typed_bookings(source_table(spark, source_dir, "bookings")))
    table.upsert(2, convert_types(source_table(spark, source_dir, "booking_updates")))
    return table.read().select("booking_id", "status", "total_amount", "check_in", "check_out", "last_updated_at", "update_count")


# Every booking with the last value that its change records give to each field.
BOOKINGS_APPLY_UPDATES_SQL = f"""
WITH {current_bookings_sql()}
SELECT booking_id, status, total_amount, check_in, check_out, last_updated_at, update_count FROM cur
"""
