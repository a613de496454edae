"""Rows taken back from all layers, and silver rows moved to the month they belong to."""

import pytest

from strata.plans.corrections import REPAIRED_BOOKINGS_SQL, repair_millisecond_bookings, repair_milliseconds, replace_batch, restated_months
from strata.plans.gold import monthly_full
from strata.plans.pipeline import full_rebuild, gold_table, read_bronze_table, read_silver_table, run_job
from strata.sources.lake import Lake
from strata.sources.landing import land_entity
from tests.helpers import assert_matches_sql

SCHEMA = "booking_id long, user_id long, property_id long, total_amount double, created_at long, landing_batch int"
JAN, FEB, MAR = 1704067200, 1706745600, 1709251200  # 2024, first second of the month in UTC

FIRST = [(1, 1, 1, 10.0, JAN, 0), (2, 1, 1, 20.0, FEB, 0)]
# Made-up faulty delivery: a wrong amount, a wrong month, and a repeat of a booking of batch 0.
FAULTY = [(3, 1, 1, 9000.0, FEB, 1), (4, 1, 1, 5.0, MAR, 1), (2, 1, 1, 20.0, FEB, 1), (5, 1, 1, 1.0, None, 1)]
RIGHT = [(3, 1, 1, 90.0, FEB, 1), (4, 1, 1, 5.0, JAN, 1)]


def months(df):
    return sorted((r.year, r.month, r.total_count, r.total_revenue) for r in df.collect())


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(scratch)
    land_entity(spark, spark.createDataFrame(FIRST + FAULTY, SCHEMA), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    land_entity(spark, spark.createDataFrame(RIGHT, SCHEMA), lake.landing("bookings"))
    return lake


def test_a_replaced_batch_leaves_no_trace_in_any_layer(spark, lake):
    want = [(2024, 1, 2, 15.0), (2024, 2, 2, 110.0)]
    assert months(replace_batch(spark, lake, "bookings", 1)) == want
    for rows in (read_bronze_table(spark, lake, "bookings"), read_silver_table(spark, lake, "bookings")):
        assert sorted((r.booking_id, r.total_amount) for r in rows.collect()) == [(1, 10.0), (2, 20.0), (3, 90.0), (4, 5.0)]
    table = gold_table(lake, "bookings", "bookings_monthly")
    assert [(r.month, r.total_count) for r in table.changes(spark).where("change_type = 'delete'").collect()] == [(3, 1)]
    snapshot = table.progress(spark)
    assert months(replace_batch(spark, lake, "bookings", 1)) == months(run_job(spark, lake, "bookings")) == want
    assert table.progress(spark) == snapshot
    full_rebuild(spark, lake, "bookings")
    assert months(run_job(spark, lake, "bookings")) == want


def test_new_files_ingested_before_the_replacement_stay(spark, lake):
    run_job(spark, lake, "bookings")
    assert months(replace_batch(spark, lake, "bookings", 1)) == [(2024, 1, 2, 15.0), (2024, 2, 2, 110.0)]


def test_only_months_of_the_batch_are_computed_anew(spark, scratch):
    lake = Lake(scratch)
    batches = lambda amount: spark.createDataFrame([(1, 1, 1, 1.0, JAN, 0), (2, 1, 1, amount, FEB, 1)], SCHEMA)
    land_entity(spark, batches(5.0), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    land_entity(spark, batches(6.0), lake.landing("bookings"), batches=[1])
    replace_batch(spark, lake, "bookings", 1)
    assert sorted((r.month, r.total_revenue, r.restated) for r in restated_months(spark, lake).collect()) == [(1, 1.0, False), (2, 6.0, True)]


def test_milliseconds_move_to_their_month_once(spark, scratch):
    lake = Lake(scratch)
    rows = [(1, 1, 1, 10.0, JAN * 1000 + 999, 0), (None, 1, 1, 3.0, FEB * 1000, 0), (2, 1, 1, None, FEB, 0), (3, 1, 1, 4.0, None, 0)]
    land_entity(spark, spark.createDataFrame(rows, SCHEMA), lake.landing("bookings"))
    run_job(spark, lake, "bookings")
    want = [(2024, 1, 1, 10.0), (2024, 2, 1, 3.0)]
    assert months(repair_milliseconds(spark, lake)) == want
    assert months(repair_milliseconds(spark, lake)) == months(run_job(spark, lake, "bookings")) == want
    silver = read_silver_table(spark, lake, "bookings")
    assert silver.count() == 4 and months(monthly_full(silver)) == want
    # A later delivery in milliseconds is another mistake, which waits for the next repair.
    land_entity(spark, spark.createDataFrame([(9, 1, 1, 1.0, MAR * 1000, 1)], SCHEMA), lake.landing("bookings"))
    assert len(months(run_job(spark, lake, "bookings"))) == 3
    assert months(repair_milliseconds(spark, lake)) == [*want, (2024, 3, 1, 1.0)]


def test_repaired_months_match_reference_sql(spark, sf_small):
    assert_matches_sql(repair_millisecond_bookings(spark, sf_small), sf_small, REPAIRED_BOOKINGS_SQL)
