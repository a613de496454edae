"""Data-quality reports: invalid and quarantined rows, unreadable dates,
duplicates, late arrivals, file lineage, orphan references, layer counts and
epoch unit mistakes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.refine import missing_id_reason
from strata.functions.temporal import epoch_millis_to_timestamp, epoch_seconds_to_timestamp, parse_date_text
from strata.plans.bookings import date_rule_sql
from strata.plans.layers import fresh_lake, land_and_refine, shared_lake, source_table
from strata.plans.pipeline import ENTITIES, read_bronze_table, read_silver_table
from strata.streaming.silver import COMMIT_VERSION, PERIOD

BOOKING_IDS = ["booking_id", "user_id", "property_id"]
# Epoch values at or above this (year 5138 when read as seconds) look like
# milliseconds written into a seconds column.
MILLIS_THRESHOLD = 100_000_000_000
# Every foreign key of the source model: (child table, column, parent table, parent column).
RELATIONS = [
    ("bookings", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("bookings", "property_id", "listings", "property_id"),
    ("reviews", "property_id", "listings", "property_id"),
    ("booking_updates", "booking_id", "bookings", "booking_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
    ("reviews", "booking_id", "bookings", "booking_id"),
    ("listings", "host_id", "hosts", "host_id"),
    ("listings", "destination_id", "destinations", "destination_id"),
]


def invalid_counts(entity: str, silver: DataFrame) -> DataFrame:
    batch = F.col("landing_batch").cast("int") if "landing_batch" in silver.columns else F.lit(0)
    return silver.groupBy(batch.alias("landing_batch")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_invalid"), True)).alias("invalid_rows")
    ).select(F.lit(entity).alias("entity"), "landing_batch", "rows", "invalid_rows")


def split_quarantine(silver: DataFrame, clean_dir: str, quarantine_dir: str, ids: list[str] = BOOKING_IDS) -> None:
    """Write silver rows to a clean table and rows missing an id to quarantine.

    Each silver row lands in exactly one of the two; rewriting from the same
    silver gives the same tables.
    """
    silver.where(~F.col("is_invalid")).write.mode("overwrite").parquet(clean_dir)
    silver.where(F.col("is_invalid")).withColumn("reason", missing_id_reason(ids)).write.mode("overwrite").parquet(
        quarantine_dir
    )


def unreadable_dates(bookings: DataFrame) -> DataFrame:
    """One row per (row, date column) whose text is present but not a date."""
    cells = bookings.select(
        "booking_id",
        F.col("landing_batch").cast("int").alias("landing_batch"),
        F.explode(
            F.array(
                F.struct(F.lit("check_in").alias("column_name"), F.col("check_in").alias("raw_text")),
                F.struct(F.lit("check_out").alias("column_name"), F.col("check_out").alias("raw_text")),
            )
        ).alias("cell"),
    ).select("booking_id", "landing_batch", "cell.column_name", "cell.raw_text")
    return cells.where(F.col("raw_text").isNotNull() & parse_date_text(F.col("raw_text")).isNull())


def duplicate_ids(bookings: DataFrame) -> DataFrame:
    """Booking ids landed more than once and whether their copies agree.

    Copies agree when the JSON image of every column but the landing batch is
    the same, tested as min == max in one map-side combinable aggregation.
    """
    others = [c for c in bookings.columns if c != "landing_batch"]
    image = F.to_json(F.struct(*others))
    grouped = bookings.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set(F.col("landing_batch").cast("int"))).alias("batches"),
        (F.min(image) == F.max(image)).alias("identical"),
    )
    return grouped.where(F.col("copies") >= 2)


def late_arrivals(bookings: DataFrame) -> DataFrame:
    """Per landing batch: rows in months already delivered by earlier batches."""
    ts = epoch_seconds_to_timestamp(F.col("created_at"))
    per = (
        bookings.where(F.col("created_at").isNotNull())
        .groupBy(F.col("landing_batch").cast("int").alias("landing_batch"), F.trunc(F.to_date(ts), "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = per.groupBy("m").agg(F.min("landing_batch").alias("first_batch"))
    flagged = per.join(first, "m").withColumn("late", F.col("first_batch") < F.col("landing_batch"))
    return flagged.groupBy("landing_batch").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).cast("long").alias("late_rows"),
        F.count(F.when(F.col("late"), True)).alias("late_months"),
        F.min(F.when(F.col("late"), F.col("m"))).alias("oldest_late_month"),
    )


def lineage_summary(bronze: DataFrame) -> DataFrame:
    ts = epoch_seconds_to_timestamp(F.col("created_at"))
    return bronze.groupBy("file_path").agg(
        F.min("landing_batch").alias("landing_batch"),
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("min_created_at"),
        F.max(ts).alias("max_created_at"),
    )


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct values and NULLs of each foreign key without a parent.

    The child side is first reduced to (value, rows) pairs, so the anti-join
    against the parent keys shuffles one row per distinct value.
    """
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        values = tables[child].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = (
            tables[parent].select(F.col(parent_column).alias("v")).where(F.col("v").isNotNull()).distinct()
            .withColumn("_parent", F.lit(True))
        )
        joined = values.join(keys, "v", "left")
        orphan = F.col("v").isNotNull() & F.col("_parent").isNull()
        summary = joined.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan, True)).alias("orphan_keys"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_refs"),
        )
        parts.append(summary.select(F.lit(f"{child}.{column}").alias("relation"), "orphan_rows", "orphan_keys", "null_refs"))
    return reduce(DataFrame.unionByName, parts)


def epoch_anomalies(bookings: DataFrame) -> DataFrame:
    suspect = bookings.where(F.col("created_at") >= F.lit(MILLIS_THRESHOLD))
    return suspect.select(
        "booking_id",
        F.col("landing_batch").cast("int").alias("landing_batch"),
        F.col("created_at").cast("long").alias("created_raw"),
        epoch_seconds_to_timestamp(F.col("created_at")).alias("as_seconds"),
        epoch_millis_to_timestamp(F.col("created_at")).alias("as_millis"),
    )


def commit_history(silver: DataFrame) -> DataFrame:
    """Per silver commit: rows, rows missing an id, months touched, batches carried.

    Shows what each incremental run added and how many gold months it forces
    to be recomputed.
    """
    return silver.groupBy(COMMIT_VERSION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_invalid"), True)).alias("invalid_rows"),
        F.countDistinct(PERIOD).alias("months"),
        F.min("landing_batch").cast("long").alias("first_batch"),
        F.max("landing_batch").cast("long").alias("last_batch"),
    )


# ---------------------------------------------------------------- queries


def silver_commit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings landed in four steps, silver run after each; one row per commit."""
    lake = fresh_lake(spark, "commit-history")
    source = source_table(spark, source_dir, "bookings")
    batches = sorted(r[0] for r in source.select("landing_batch").distinct().collect())
    step = max(1, -(-len(batches) // 4))
    for i in range(0, len(batches), step):
        land_and_refine(spark, source, lake, "bookings", batches[i : i + step])
    return commit_history(read_silver_table(spark, lake, "bookings"))


def invalid_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = shared_lake(spark, source_dir)
    parts = [invalid_counts(e, read_silver_table(spark, lake, e)) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def quarantine_invalid_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = shared_lake(spark, source_dir, ["bookings"])
    out = fresh_lake(spark, "quarantine")
    clean_dir, quarantine_dir = out.output("bookings_clean"), out.output("bookings_quarantine")
    split_quarantine(read_silver_table(spark, lake, "bookings"), clean_dir, quarantine_dir)
    return spark.read.parquet(quarantine_dir).select(
        "booking_id", "user_id", "property_id", "total_amount", "created_at", "landing_batch", "reason"
    )


def unparseable_dates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return unreadable_dates(source_table(spark, source_dir, "bookings"))


def duplicate_bookings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_ids(source_table(spark, source_dir, "bookings"))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(source_table(spark, source_dir, "bookings")).select(
        "landing_batch", "rows", "late_rows", "late_months", "oldest_late_month"
    )


def file_lineage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = shared_lake(spark, source_dir, ["bookings"])
    return lineage_summary(read_bronze_table(spark, lake, "bookings")).select(
        "file_path", "landing_batch", "rows", "min_created_at", "max_created_at"
    )


def orphan_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references({e: source_table(spark, source_dir, e) for e in ENTITIES})


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = shared_lake(spark, source_dir)
    parts = []
    for entity in ENTITIES:
        layers = {
            "source_rows": source_table(spark, source_dir, entity),
            "bronze_rows": read_bronze_table(spark, lake, entity),
            "silver_rows": read_silver_table(spark, lake, entity),
        }
        for layer, df in layers.items():
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "n"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("entity").agg(
        *[F.sum(F.when(F.col("layer") == name, F.col("n"))).cast("long").alias(name) for name in ("source_rows", "bronze_rows", "silver_rows")]
    )
    consistent = (F.col("source_rows") == F.col("bronze_rows")) & (F.col("bronze_rows") == F.col("silver_rows"))
    return counts.withColumn("consistent", consistent)


def epoch_unit_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return epoch_anomalies(source_table(spark, source_dir, "bookings"))


# Booking cells whose date text is present but not a date.
UNPARSEABLE_DATES_SQL = f"""
SELECT booking_id, CAST(landing_batch AS INT) AS landing_batch, 'check_in' AS column_name, check_in AS raw_text
FROM bookings WHERE check_in IS NOT NULL AND ({date_rule_sql('check_in')}) IS NULL
UNION ALL
SELECT booking_id, CAST(landing_batch AS INT), 'check_out', check_out
FROM bookings WHERE check_out IS NOT NULL AND ({date_rule_sql('check_out')}) IS NULL
"""

# Booking ids landed more than once; whether the copies agree apart from the batch.
DUPLICATE_BOOKINGS_SQL = """
SELECT booking_id, count(*) AS copies, list_sort(list(DISTINCT CAST(landing_batch AS INT))) AS batches,
       count(DISTINCT (user_id, property_id, check_in, check_out, guests_count, total_amount, status,
                       created_at, updated_at)) = 1 AS identical
FROM bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

# Rows per landing batch falling in months first delivered by an earlier batch.
LATE_ARRIVALS_SQL = """
WITH r AS (SELECT CAST(landing_batch AS INT) AS b,
                  CAST(date_trunc('month', make_timestamp(created_at * 1000000)) AS DATE) AS m
           FROM bookings WHERE created_at IS NOT NULL),
f AS (SELECT m, min(b) AS fb FROM r GROUP BY 1)
SELECT b AS landing_batch, count(*) AS rows, count(*) FILTER (WHERE fb < b) AS late_rows,
       count(DISTINCT m) FILTER (WHERE fb < b) AS late_months, min(m) FILTER (WHERE fb < b) AS oldest_late_month
FROM r JOIN f USING (m) GROUP BY 1
"""

# Orphan references per foreign key.
ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{column}' AS relation,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs
FROM {child} c"""
    for child, column, parent, pcol in RELATIONS
)

# Booking rows whose epoch creation time looks like milliseconds.
EPOCH_ANOMALIES_SQL = """
SELECT booking_id, CAST(landing_batch AS INT) AS landing_batch, created_at AS created_raw,
       make_timestamp(created_at * 1000000) AS as_seconds, make_timestamp(created_at * 1000) AS as_millis
FROM bookings WHERE created_at >= 100000000000
"""

# Silver rows and rows missing an id per entity and landing batch.
INVALID_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {batch} AS landing_batch, count(*) AS rows,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in ids)}) AS invalid_rows
FROM {entity} GROUP BY 2"""
    for entity, batch, ids in [
        ("bookings", "CAST(landing_batch AS INT)", ["booking_id", "user_id", "property_id"]),
        ("booking_updates", "CAST(landing_batch AS INT)", ["update_id", "booking_id"]),
        ("payments", "CAST(landing_batch AS INT)", ["payment_id", "booking_id"]),
        ("reviews", "CAST(landing_batch AS INT)", ["review_id", "booking_id", "property_id", "user_id"]),
        ("users", "0", ["user_id"]),
        ("hosts", "0", ["host_id"]),
        ("listings", "0", ["property_id", "host_id", "destination_id"]),
        ("destinations", "0", ["destination_id"]),
    ]
)

# Source, bronze and silver rows per entity: equal after a correct run.
LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*) AS source_rows, count(*) AS bronze_rows, count(*) AS silver_rows, true AS consistent FROM {e}"
    for e in ENTITIES
)

# Quarantined silver bookings with the NULL id columns named.
QUARANTINE_SQL = """
SELECT booking_id, user_id, property_id, total_amount, make_timestamp(created_at * 1000000) AS created_at,
       CAST(landing_batch AS BIGINT) AS landing_batch,
       concat_ws(',', CASE WHEN booking_id IS NULL THEN 'booking_id' END,
                      CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN property_id IS NULL THEN 'property_id' END) AS reason
FROM bookings WHERE booking_id IS NULL OR user_id IS NULL OR property_id IS NULL
"""
