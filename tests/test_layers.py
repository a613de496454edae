"""Landing, bronze, silver and gold over small tables the tests build."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.incremental import GoldTable, full_recompute, semi_join
from strata.plans import gold as gold_plans
from strata.plans.pipeline import bronze, full_rebuild, gold, read_bronze_table, read_gold, read_silver_table, run_job, silver
from strata.sources.lake import Lake
from strata.sources.landing import land_entity
from strata.streaming.silver import ProgressMismatch, change_feed, latest_version

BOOKING_SCHEMA = "booking_id long, user_id long, property_id long, check_in string, total_amount double, created_at long, landing_batch int"
JAN = 1704067200  # 2024-01-01 00:00:00 UTC
FEB = 1706745600  # 2024-02-01 00:00:00 UTC

# Made-up bookings with odd rows: NULL id, NULL amount, NULL instant, a repeat,
# a millisecond instant and junk date text.
ODD_ROWS = [
    (1, 10, 100, "2024-1-5", 100.0, JAN + 10, 0),
    (2, 11, 100, "TBD", 50.0, JAN + 20, 0),
    (None, 12, 101, "2024-02-01", 10.0, FEB + 5, 0),
    (3, None, 101, None, None, FEB + 6, 1),
    (4, 13, 102, "2024-02-03T10:00:00.000Z", 25.5, None, 1),
    (1, 10, 100, "2024-1-5", 100.0, JAN + 10, 1),
    (5, 14, 103, " 2024-03-01 ", 7.25, 1709251200000, 2),
]


def _bookings(spark, rows=ODD_ROWS):
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


def _gold_rows(df):
    return sorted((r["year"], r["month"], r["total_count"], None if r["total_revenue"] is None else round(r["total_revenue"], 6)) for r in df.collect())


def test_json_landing_keeps_all_null_columns_and_replaces_batches(spark, scratch):
    df = _bookings(spark).withColumn("empty_note", F.lit(None).cast("string"))
    land_entity(spark, df, f"{scratch}/bookings")
    land_entity(spark, df, f"{scratch}/bookings")
    back = spark.read.option("recursiveFileLookup", "true").json(f"{scratch}/bookings")
    assert "empty_note" in back.columns
    assert back.count() == len(ODD_ROWS)


def test_json_landing_is_compressed(spark, scratch):
    land_entity(spark, spark.range(20_000).selectExpr("id as booking_id", "'pending' as status"), f"{scratch}/bookings")
    back = spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/bookings")
    files = back.select("value", "_metadata.file_path", "_metadata.file_size")
    text = files.agg(F.sum(F.length("value"))).first()[0]
    assert sum(r[1] for r in files.drop("value").distinct().collect()) < text / 4


def test_new_batches_are_landed_in_one_pass(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def seen(rows):
        for part in rows:
            read.add(part.num_rows)
            yield part

    rows = spark.range(90).selectExpr("id as booking_id", "cast(id % 3 as int) as landing_batch")
    assert land_entity(spark, rows.mapInArrow(seen, rows.schema), f"{scratch}/bookings", batches=[0, 1, 2, 3]) == [0, 1, 2, 3]
    # Once for the three batches with rows, once for the one without.
    assert read.value == 180
    landed = {b: spark.read.schema(rows.schema).json(f"{scratch}/bookings/batch_0{b}") for b in range(4)}
    assert [landed[b].where(f"landing_batch = {b}").count() for b in range(4)] == [30, 30, 30, 0]
    assert sorted(os.listdir(f"{scratch}/bookings")) == ["batch_00", "batch_01", "batch_02", "batch_03"]


def test_bronze_rerun_adds_nothing_and_keeps_lineage(spark, scratch):
    lake = Lake(scratch)
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    bronze(spark, lake, "bookings")
    first = read_bronze_table(spark, lake, "bookings")
    assert first.count() == len(ODD_ROWS)
    assert {"file_path", "file_modification_time", "ingested_at"} <= set(first.columns)
    assert first.where(F.col("file_path").isNull()).count() == 0
    bronze(spark, lake, "bookings")
    assert read_bronze_table(spark, lake, "bookings").count() == len(ODD_ROWS)


def test_silver_types_flags_and_refuses_without_progress(spark, scratch):
    lake = Lake(scratch)
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    bronze(spark, lake, "bookings")
    silver(spark, lake, "bookings")
    rows = read_silver_table(spark, lake, "bookings")
    types = dict(rows.dtypes)
    assert types["created_at"] == "timestamp" and types["check_in"] == "date"
    assert rows.where("is_invalid").count() == 2
    assert rows.where(F.col("check_in").isNull()).count() == 2
    assert latest_version(spark, lake.silver("bookings")) == 0
    with pytest.raises(ProgressMismatch):
        from strata.streaming.bronze import bronze_schema
        from strata.sources.schema_store import stored_schema
        from strata.streaming.silver import refine_to_silver

        refine_to_silver(
            spark,
            lake.bronze("bookings"),
            bronze_schema(stored_schema(spark, lake.schema_store("bookings"))),
            lake.silver("bookings"),
            f"{scratch}/elsewhere",
        )


def test_gold_counts_nulls_as_promised(spark, scratch):
    lake = Lake(scratch)
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    result = _gold_rows(run_job(spark, lake, "bookings"))
    assert len(result) == 3
    assert result[:2] == [(2024, 1, 3, 250.0), (2024, 2, 1, 10.0)]
    assert result[2][0] > 50000 and result[2][2:] == (1, 7.25)


def test_all_null_amounts_give_null_revenue(spark, scratch):
    lake = Lake(scratch)
    rows = [(1, 1, 1, None, None, JAN, 0), (2, 1, 1, None, None, JAN + 1, 0)]
    land_entity(spark, _bookings(spark, rows), lake.landing("bookings"))
    assert _gold_rows(run_job(spark, lake, "bookings")) == [(2024, 1, 2, None)]


def test_change_feed_and_newest_commit(spark, scratch):
    lake = Lake(scratch)
    df = _bookings(spark)
    for batch in (0, 1, 2):
        land_entity(spark, df, lake.landing("bookings"), batches=[batch])
        bronze(spark, lake, "bookings")
        silver(spark, lake, "bookings")
    assert latest_version(spark, lake.silver("bookings")) == 2
    feed = change_feed(spark, lake.silver("bookings"), 1)
    assert sorted(r[0] for r in feed.select("landing_batch").distinct().collect()) == [1, 2]
    assert change_feed(spark, lake.silver("bookings"), 3).count() == 0


def test_skipped_gold_runs_catch_up_and_rebuild_matches(spark, scratch):
    lake = Lake(scratch)
    df = _bookings(spark)
    land_entity(spark, df, lake.landing("bookings"), batches=[0])
    run_job(spark, lake, "bookings")
    for batch in (1, 2):
        land_entity(spark, df, lake.landing("bookings"), batches=[batch])
        bronze(spark, lake, "bookings")
        silver(spark, lake, "bookings")
    gold(spark, lake, "bookings")
    expected = _gold_rows(full_recompute(read_silver_table(spark, lake, "bookings"), gold_plans.MONTHLY))
    assert _gold_rows(read_gold(spark, lake)) == expected
    before = gold(spark, lake, "bookings")
    assert not before.refreshed
    full_rebuild(spark, lake, "bookings")
    assert lake.active_generation(spark, "bookings") == 1
    assert _gold_rows(read_gold(spark, lake)) == expected
    assert read_silver_table(spark, lake, "bookings").count() == len(ODD_ROWS)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batch_of=st.lists(st.integers(0, 2), min_size=len(ODD_ROWS), max_size=len(ODD_ROWS)),
    gold_after=st.sets(st.integers(0, 2)),
)
def test_incremental_gold_equals_full_recompute(spark, batch_of, gold_after):
    from strata.session import scratch_root

    lake = Lake(scratch_root(spark, "prop"))
    rows = [r[:-1] + (b,) for r, b in zip(ODD_ROWS, batch_of)]
    df = _bookings(spark, rows)
    for batch in (0, 1, 2):
        if batch in batch_of:
            land_entity(spark, df, lake.landing("bookings"), batches=[batch])
            bronze(spark, lake, "bookings")
            silver(spark, lake, "bookings")
        has_silver = latest_version(spark, lake.silver("bookings")) is not None
        if has_silver and (batch in gold_after or batch == 2):
            gold(spark, lake, "bookings")
            expected = _gold_rows(full_recompute(read_silver_table(spark, lake, "bookings"), gold_plans.MONTHLY))
            assert _gold_rows(read_gold(spark, lake)) == expected


def test_gold_table_rejects_duplicate_keys(spark, scratch):
    from strata.operators.upsert import DuplicateSourceKeys

    table = GoldTable(f"{scratch}/gold", gold_plans.MONTHLY_SCHEMA, ["year", "month"])
    table.ensure(spark)
    dup = spark.createDataFrame([(2024, 1, 1, 1.0), (2024, 1, 2, 2.0)], gold_plans.MONTHLY_SCHEMA)
    with pytest.raises(DuplicateSourceKeys):
        table.commit(spark, dup, 0, check_keys=True)
    assert table.progress(spark) == (0, -1)


def test_job_stops_at_first_failing_stage(spark, scratch):
    from strata.plans.pipeline import StageFailed

    lake = Lake(scratch)
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    before = _gold_rows(read_gold(spark, lake))
    # A made-up corrupted line, landed on purpose to make bronze fail.
    spark.createDataFrame([('{"booking_id": "not a number", "created_at": 1}',)], "value string").write.text(
        f"{lake.landing('bookings')}/batch_07"
    )
    with pytest.raises(StageFailed) as failure:
        run_job(spark, lake, "bookings")
    assert failure.value.stage == "bronze"
    assert latest_version(spark, lake.silver("bookings")) == 0
    assert _gold_rows(read_gold(spark, lake)) == before


def test_gold_rerun_after_crash_before_progress_converges(spark, scratch):
    lake = Lake(scratch)
    df = _bookings(spark)
    land_entity(spark, df, lake.landing("bookings"), batches=[0])
    run_job(spark, lake, "bookings")
    table = GoldTable(lake.gold("bookings_monthly"), gold_plans.MONTHLY_SCHEMA, ["year", "month"])
    snapshot, _ = table.progress(spark)
    # A snapshot written by a run that stopped before recording its progress.
    spark.createDataFrame([(1999, 1, 99, 9.0)], gold_plans.MONTHLY_SCHEMA).write.parquet(table.snapshot_path(snapshot + 1))
    assert _gold_rows(read_gold(spark, lake)) != [(1999, 1, 99, 9.0)]
    land_entity(spark, df, lake.landing("bookings"), batches=[1, 2])
    run_job(spark, lake, "bookings")
    expected = _gold_rows(full_recompute(read_silver_table(spark, lake, "bookings"), gold_plans.MONTHLY))
    assert _gold_rows(read_gold(spark, lake)) == expected


def test_commit_history_counts_each_commit(spark, sf_small):
    from strata.plans.quality import silver_commit_history

    rows = silver_commit_history(spark, sf_small).orderBy("commit_version").collect()
    source = spark.read.parquet(f"{sf_small}/bookings.parquet")
    assert [r["commit_version"] for r in rows] == [0, 1, 2, 3]
    assert sum(r["rows"] for r in rows) == source.count()
    assert rows[0]["first_batch"] == 0 and rows[-1]["last_batch"] == 19
    missing = source.where("booking_id IS NULL OR user_id IS NULL OR property_id IS NULL").count()
    assert sum(r["invalid_rows"] for r in rows) == missing


def test_silver_writes_month_folders_without_sorting_rows(spark, scratch):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    lake = Lake(scratch)
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert read_silver_table(spark, lake, "bookings").count() == len(ODD_ROWS)


def test_refresh_joins_groups_and_not_their_rows(spark, scratch, monkeypatch):
    lake, joined = Lake(scratch), []
    monkeypatch.setattr("strata.operators.incremental.semi_join", lambda rows, keys_df, keys: (joined.append(rows), semi_join(rows, keys_df, keys))[1])
    land_entity(spark, _bookings(spark), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    assert joined[0].columns == ["year", "month", "total_count", "total_revenue"]
    assert joined[0].count() == read_gold(spark, lake).count()
