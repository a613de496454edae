"""Jobs over the layers of the travel-booking source model.

Each public function takes ``(spark, source_dir)``: ``source_dir`` holds the
source system's tables as ``<entity>.parquet``.  A job lands those tables in a
fresh lake under the session's shared folder, runs the layer stages it is
about and returns the resulting table as a DataFrame (read lazily from files
that stay in place).
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans import gold as gold_plans
from strata.plans.pipeline import (
    ENTITIES,
    bronze,
    full_rebuild,
    gold,
    gold_table,
    read_bronze_table,
    read_gold,
    read_silver_table,
    run_job,
    silver,
)
from strata.session import prepare, scratch_root
from strata.sources.lake import Lake
from strata.sources.landing import land_entity, land_tables
from strata.sources.paths import folder_state
from strata.sources.schema_store import schema_rows, stored_schema
from strata.streaming.silver import COMMIT_VERSION, change_feed

BOOKINGS = "bookings"


def source_table(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """A source table, read in a session pinned to UTC (months and dates are UTC)."""
    prepare(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{entity}.parquet")


def fresh_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(scratch_root(spark, label))


# One landed-and-refined lake per (application, source folder, format), so
# reports over several layers do not land the same tables again, with the steps
# done in it for each source table and the state of that table's files.
_SHARED: dict[tuple[str, str, str], tuple[Lake, dict[str, tuple[str, set[str]]]]] = {}
_SHARED_LOCK = threading.Lock()


def shared_lake(spark: SparkSession, source_dir: str, entities: Iterable[str] = ENTITIES, fmt: str = "json") -> Lake:
    """A lake with ``entities`` landed, in bronze and in silver."""
    prepare(spark)
    key = (spark.sparkContext.applicationId, source_dir, fmt)
    with _SHARED_LOCK:
        states = {e: folder_state(spark, f"{source_dir.rstrip('/')}/{e}.parquet") for e in entities}
        lake, done = _SHARED.get(key, (None, {}))
        if lake is None or any(e in done and done[e][0] != state for e, state in states.items()):
            lake, done = fresh_lake(spark, "lake"), {}
            _SHARED[key] = (lake, done)
        for entity, state in states.items():
            finished = done.setdefault(entity, (state, set()))[1]
            steps = {
                "land": lambda e=entity: land_entity(spark, source_table(spark, source_dir, e), lake.landing(e), fmt=fmt),
                "bronze": lambda e=entity: bronze(spark, lake, e, fmt),
                "silver": lambda e=entity: silver(spark, lake, e),
            }
            for name, step in steps.items():
                if name not in finished:
                    step()
                    finished.add(name)
    return lake


def shared_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly bookings gold table of the shared lake, refreshed."""
    lake = shared_lake(spark, source_dir, [BOOKINGS])
    gold(spark, lake, BOOKINGS)
    return read_gold(spark, lake)


def replay_batches(
    spark: SparkSession,
    source: DataFrame,
    lake: Lake,
    entity: str,
    batches: Iterable[int],
    gold_after: Iterable[int] = (),
    run_silver: bool = True,
    since: str = "progress",
) -> None:
    """Land ``source`` one landing batch at a time, running the layers after each.

    Bronze (and silver, unless ``run_silver`` is off) run after every batch;
    gold runs only after the batches in ``gold_after``.
    """
    gold_set = set(gold_after)
    for batch in batches:
        land_entity(spark, source, lake.landing(entity), batches=[batch])
        bronze(spark, lake, entity)
        if run_silver:
            silver(spark, lake, entity)
        if batch in gold_set:
            gold(spark, lake, entity, since=since)


def land_and_refine(spark: SparkSession, source: DataFrame, lake: Lake, entity: str, batches: list[int]) -> None:
    """Land ``batches`` of ``source`` together, then run bronze and silver once."""
    land_entity(spark, source, lake.landing(entity), batches=batches)
    bronze(spark, lake, entity)
    silver(spark, lake, entity)


def _batches(source: DataFrame) -> list[int]:
    return sorted(r[0] for r in source.select("landing_batch").distinct().collect())


# ---------------------------------------------------------------- landing


def land_source_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the eight entities as JSON lines, one folder per entity and batch."""
    prepare(spark)
    lake = fresh_lake(spark, "landing")
    tables = {e: source_table(spark, source_dir, e) for e in ENTITIES}
    return land_tables(spark, tables, f"{lake.root}/landing")


def landed_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """(entity, column, type) of every landed entity as bronze stores it."""
    lake = shared_lake(spark, source_dir)
    rows = []
    for entity in ENTITIES:
        schema = stored_schema(spark, lake.schema_store(entity)) or StructType([])
        rows += [(entity, name, dtype) for name, dtype in schema_rows(schema)]
    return spark.createDataFrame(rows, "entity STRING, column_name STRING, data_type STRING")


# ---------------------------------------------------------------- bronze

_BRONZE_COLUMNS = {
    "bookings": "booking_id user_id property_id check_in check_out guests_count total_amount status created_at updated_at landing_batch",
    "booking_updates": "update_id booking_id status total_amount check_in check_out change_reason updated_at landing_batch",
    "payments": "payment_id booking_id amount payment_method status paid_at landing_batch",
    "reviews": "review_id booking_id property_id user_id rating comment created_at is_deleted landing_batch",
    "users": "user_id email name country is_business created_at",
    "hosts": "host_id name email country joined_at is_verified rating is_active",
    "listings": "property_id host_id destination_id title property_type base_price max_guests bedrooms amenities location created_at",
    "destinations": "destination_id destination country state_or_province description",
}
_LINEAGE = ["file_path", "file_modification_time", "ingested_at"]


def bronze_rows(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Bronze table of ``entity`` after ingesting all its landed files."""
    lake = shared_lake(spark, source_dir, [entity])
    df = read_bronze_table(spark, lake, entity)
    return df.select(*_BRONZE_COLUMNS[entity].split(), *_LINEAGE)


def bronze_ingest_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "bookings")


def bronze_ingest_booking_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "booking_updates")


def bronze_ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "payments")


def bronze_ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "reviews")


def bronze_ingest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "users")


def bronze_ingest_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "hosts")


def bronze_ingest_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "listings")


def bronze_ingest_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_rows(spark, source_dir, "destinations")


def bronze_ingest_parquet_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze bookings (and listings) landed as Parquet, source types kept."""
    lake = shared_lake(spark, source_dir, ["bookings", "listings"], fmt="parquet")
    return read_bronze_table(spark, lake, "bookings").select(*_BRONZE_COLUMNS["bookings"].split(), *_LINEAGE)


# ---------------------------------------------------------------- silver

_SILVER_COLUMNS = {
    "bookings": _BRONZE_COLUMNS["bookings"].split() + _LINEAGE,
    "booking_updates": _BRONZE_COLUMNS["booking_updates"].split(),
    "payments": _BRONZE_COLUMNS["payments"].split(),
    "reviews": _BRONZE_COLUMNS["reviews"].split(),
    "users": _BRONZE_COLUMNS["users"].split(),
    "hosts": _BRONZE_COLUMNS["hosts"].split(),
    "listings": _BRONZE_COLUMNS["listings"].split(),
    "destinations": _BRONZE_COLUMNS["destinations"].split(),
}


def silver_rows(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Silver table of ``entity`` after refining all of its bronze rows."""
    lake = shared_lake(spark, source_dir, [entity])
    df = read_silver_table(spark, lake, entity)
    return df.select(*_SILVER_COLUMNS[entity], "is_invalid", "_silver_processed_at")


def silver_refine_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "bookings")


def silver_refine_booking_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "booking_updates")


def silver_refine_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "payments")


def silver_refine_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "reviews")


def silver_refine_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "users")


def silver_refine_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "hosts")


def silver_refine_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "listings")


def silver_refine_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_rows(spark, source_dir, "destinations")


# ---------------------------------------------------------------- gold


def gold_bookings_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold maintained over two landings (batches 0-9, then the rest)."""
    prepare(spark)
    lake = fresh_lake(spark, "gold-monthly")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    half = len(batches) // 2
    for step in (batches[:half], batches[half:]):
        land_entity(spark, source, lake.landing(BOOKINGS), batches=step)
        run_job(spark, lake, BOOKINGS)
    return read_gold(spark, lake)


def landing_to_gold_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole bookings job over all landed files, then a no-op rerun."""
    prepare(spark)
    lake = fresh_lake(spark, "job")
    land_entity(spark, source_table(spark, source_dir, BOOKINGS), lake.landing(BOOKINGS))
    run_job(spark, lake, BOOKINGS)
    return run_job(spark, lake, BOOKINGS)


def gold_catchup_after_skipped_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver after every landing batch, gold only now and then; gold ends right."""
    prepare(spark)
    lake = fresh_lake(spark, "catchup")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    gold_after = set(batches[::4]) | {batches[-1]}
    replay_batches(spark, source, lake, BOOKINGS, batches, gold_after=gold_after)
    return read_gold(spark, lake)


def gold_newest_commit_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold refreshed only from months in silver's newest commit (the lossy rule)."""
    prepare(spark)
    lake = fresh_lake(spark, "newest-only")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    replay_batches(spark, source, lake, BOOKINGS, batches, gold_after={batches[0], batches[-1]}, since="newest")
    return read_gold(spark, lake)


def silver_change_feed_read(spark: SparkSession, source_dir: str, landing_batch: int = 12) -> DataFrame:
    """Silver rows committed at or after the commit that carried ``landing_batch``."""
    prepare(spark)
    lake = fresh_lake(spark, "change-feed")
    source = source_table(spark, source_dir, BOOKINGS)
    replay_batches(spark, source, lake, BOOKINGS, _batches(source))
    rows = read_silver_table(spark, lake, BOOKINGS)
    first = rows.where(F.col("landing_batch") == landing_batch).agg(F.min(COMMIT_VERSION)).collect()[0][0]
    start = first if first is not None else 1 << 62
    feed = change_feed(spark, lake.silver(BOOKINGS), start)
    return feed.select("booking_id", "created_at", "total_amount", "landing_batch", "is_invalid", COMMIT_VERSION)


def gold_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes the second gold run made: inserts and before/after images."""
    prepare(spark)
    lake = fresh_lake(spark, "gold-changes")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    half = len(batches) // 2
    for step in (batches[:half], batches[half:]):
        land_entity(spark, source, lake.landing(BOOKINGS), batches=step)
        run_job(spark, lake, BOOKINGS)
    table = gold_table(lake, BOOKINGS, "bookings_monthly")
    snapshot, _ = table.progress(spark)
    return table.changes(spark, snapshot).select(
        "year", "month", "change_type", "total_count", "total_revenue", COMMIT_VERSION
    )


def gold_refresh_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What gold refreshes after some of the landing batches read, against all rows there were."""
    lake = fresh_lake(spark, "refresh-cost")
    source = source_table(spark, source_dir, BOOKINGS)
    table, costs, first = gold_table(lake, BOOKINGS, "bookings_monthly"), [], 0
    batches = _batches(source)
    for last in (0, 1, 4, 9, 19):
        replay_batches(spark, source, lake, BOOKINGS, [b for b in batches if first <= b <= last])
        first = last + 1
        done = gold(spark, lake, BOOKINGS, measure=True)
        if done.refreshed:
            months = table.recomputed(spark, done.snapshot).select("year", "month")
            rows = read_silver_table(spark, lake, BOOKINGS)
            month = rows.select(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            recomputed = month.join(months, ["year", "month"], "left_semi").count()
            costs.append((last, done.commits, months.count(), recomputed, done.rows_read, rows.count()))
    columns = "silver_commits long, months_recomputed long, rows_recomputed long, rows_read long, full_rows long"
    return spark.createDataFrame(costs, f"after_batch int, {columns}")


def full_rebuild_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after discarding silver and gold and reloading them from bronze."""
    prepare(spark)
    lake = fresh_lake(spark, "rebuild")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    half = len(batches) // 2
    for step in (batches[:half], batches[half:]):
        land_entity(spark, source, lake.landing(BOOKINGS), batches=step)
        run_job(spark, lake, BOOKINGS)
    full_rebuild(spark, lake, BOOKINGS)
    return read_gold(spark, lake)


def gold_incremental_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months where the incrementally kept gold differs from a full recompute."""
    prepare(spark)
    lake = fresh_lake(spark, "gold-check")
    source = source_table(spark, source_dir, BOOKINGS)
    batches = _batches(source)
    replay_batches(spark, source, lake, BOOKINGS, batches, gold_after=set(batches[::3]) | {batches[-1]})
    full = gold_plans.monthly_full(read_silver_table(spark, lake, BOOKINGS))
    return gold_plans.incremental_differences(read_gold(spark, lake), full)



# Rows written per entity and landing batch (entities without batches in batch 0).
LANDING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, CAST({'landing_batch' if e in ('bookings', 'booking_updates', 'payments', 'reviews') else '0'} AS INT) AS landing_batch, "
    f"count(*) AS row_count FROM {e} GROUP BY 2"
    for e in ENTITIES
)

_MONTHS_SQL = """
SELECT *, CAST(year(make_timestamp(created_at * 1000000)) AS INT) AS y,
          CAST(month(make_timestamp(created_at * 1000000)) AS INT) AS m,
          dense_rank() OVER (ORDER BY landing_batch) - 1 AS step,
          count(DISTINCT landing_batch) OVER () AS steps
FROM bookings"""

# Gold refreshed only from the months of silver's newest commit, run after the
# first and the last landing batch: last-batch months hold all rows, months of
# the first batch alone hold the first batch's rows, other months are absent.
NEWEST_COMMIT_ONLY_SQL = f"""
WITH b AS ({_MONTHS_SQL}),
last_m AS (SELECT DISTINCT y, m FROM b WHERE step = steps - 1 AND created_at IS NOT NULL),
first_m AS (SELECT DISTINCT y, m FROM b WHERE step = 0 AND created_at IS NOT NULL)
SELECT y AS year, m AS month, count(booking_id) AS total_count, sum(total_amount) AS total_revenue
FROM b WHERE created_at IS NOT NULL AND (y, m) IN (SELECT (y, m) FROM last_m) GROUP BY 1, 2
UNION ALL
SELECT y, m, count(booking_id), sum(total_amount)
FROM b WHERE created_at IS NOT NULL AND step = 0
  AND (y, m) IN (SELECT (y, m) FROM first_m) AND (y, m) NOT IN (SELECT (y, m) FROM last_m)
GROUP BY 1, 2
"""

# Changes of the second of two gold runs (first half of the batches, then all):
# new months are inserts, months whose values moved give pre- and post-images.
GOLD_CHANGE_FEED_SQL = f"""
WITH b AS ({_MONTHS_SQL}),
after AS (SELECT y, m, count(booking_id) AS c, sum(total_amount) AS r FROM b WHERE created_at IS NOT NULL GROUP BY 1, 2),
before AS (SELECT y, m, count(booking_id) AS c, sum(total_amount) AS r FROM b
           WHERE created_at IS NOT NULL AND step < steps // 2 GROUP BY 1, 2)
SELECT a.y AS year, a.m AS month, 'insert' AS change_type, a.c AS total_count, a.r AS total_revenue, CAST(2 AS BIGINT) AS commit_version
FROM after a LEFT JOIN before p USING (y, m) WHERE p.c IS NULL
UNION ALL
SELECT p.y, p.m, 'update_preimage', p.c, p.r, CAST(2 AS BIGINT) FROM after a JOIN before p USING (y, m)
WHERE a.c <> p.c OR abs(a.r - p.r) > 1e-9 * greatest(abs(a.r), abs(p.r))
UNION ALL
SELECT a.y, a.m, 'update_postimage', a.c, a.r, CAST(2 AS BIGINT) FROM after a JOIN before p USING (y, m)
WHERE a.c <> p.c OR abs(a.r - p.r) > 1e-9 * greatest(abs(a.r), abs(p.r))
"""

# Silver rows of the commits of landing batch 12 and later (one commit per batch).
SILVER_CHANGE_FEED_SQL = f"""
WITH b AS ({_MONTHS_SQL})
SELECT booking_id, make_timestamp(created_at * 1000000) AS created_at, total_amount,
       CAST(landing_batch AS BIGINT) AS landing_batch,
       (booking_id IS NULL OR user_id IS NULL OR property_id IS NULL) AS is_invalid,
       CAST(step AS BIGINT) AS commit_version
FROM b WHERE landing_batch >= 12
"""

# A correctly maintained gold table differs from the full recompute nowhere.
NO_DIFFERENCES_SQL = """
SELECT CAST(NULL AS INT) AS year, CAST(NULL AS INT) AS month, CAST(NULL AS BIGINT) AS gold_count,
       CAST(NULL AS BIGINT) AS full_count, CAST(NULL AS DOUBLE) AS gold_revenue, CAST(NULL AS DOUBLE) AS full_revenue
WHERE false
"""
