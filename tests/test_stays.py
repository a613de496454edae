"""Overlapping stays and revenue per month of stay, on hand-written bookings."""

import random
from datetime import date

from pyspark.sql import functions as F

from strata.plans.booking_state import BookingState, CurrentBookings, booking_parts, current, merged, update_parts
from strata.plans.bookings import current_bookings, typed_bookings
from strata.functions.refine import convert_types
from strata.plans.layers import land_and_refine
from strata.plans.stays import DOUBLE_BOOKED_SQL, EarnedRevenue, double_booked, double_booked_stays, stays_of
from strata.sources.lake import Lake
from tests.helpers import assert_matches_sql

STAY = "booking_id long, property_id long, check_in date, check_out date, status string"
BOOKING = (
    "booking_id long, user_id long, property_id long, check_in string, check_out string, guests_count int,"
    " total_amount double, status string, created_at long, updated_at long, landing_batch int"
)
UPDATE = "update_id long, booking_id long, status string, total_amount double, check_in string, check_out string, updated_at long, landing_batch int"


def day(n):
    return date(2024, 1, n)


def test_stays_that_share_nights(spark):
    rows = [
        (1, 7, day(1), day(10), None), (2, 7, day(9), day(12), "confirmed"), (3, 7, day(2), day(4), "pending"),
        (4, 7, day(12), day(13), "confirmed"),  # arrives as another leaves
        (5, 7, day(1), day(31), "cancelled"), (6, 8, day(1), day(31), "confirmed"), (7, None, day(1), day(9), None),
        (8, 7, day(5), day(5), None), (9, 7, day(20), day(22), None), (10, 7, day(20), day(22), None), (11, 7, None, day(22), None),
    ]
    found = double_booked(stays_of(spark.createDataFrame(rows, STAY))).collect()
    assert sorted((r.booking_id, r.overlapping_stays, r.contested_nights) for r in found) == [
        (1, 2, 3), (2, 1, 1), (3, 1, 2), (9, 1, 2), (10, 1, 2)
    ]


def test_a_busy_listing_equals_comparing_all_its_stays(spark):
    draw = random.Random(2)
    rows = [(n, 1, day(start := draw.randrange(1, 28)), day(draw.randrange(start + 1, 32)), None) for n in range(300)]
    nights = {r[0]: set(range(r[2].day, r[3].day)) for r in rows}
    found = double_booked(stays_of(spark.createDataFrame(rows, STAY))).collect()
    want = []
    for n, own in nights.items():
        others = [o for m, o in nights.items() if m != n and o & own]
        if others:
            want.append((n, len(others), len(own & set().union(*others))))
    assert sorted((r.booking_id, r.overlapping_stays, r.contested_nights) for r in found) == sorted(want)


def test_double_booked_stays_match_reference_sql(spark, sf_small):
    assert_matches_sql(double_booked_stays(spark, sf_small), sf_small, DOUBLE_BOOKED_SQL)


def test_booking_state_merges_in_any_order(spark, sf_small):
    bookings, updates = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("bookings", "booking_updates"))
    want = current_bookings(bookings, updates)
    parts = booking_parts(typed_bookings(bookings)).unionByName(update_parts(convert_types(updates)), allowMissingColumns=True)
    third = F.pmod(F.hash(F.to_json(F.struct("*"))), F.lit(3))
    found = current(merged(merged(parts.where(third == 0)).unionByName(merged(parts.where(third > 0))).unionByName(parts.where(third == 1))))
    assert found.count() == want.count()
    assert found.exceptAll(want.select(found.columns)).isEmpty()


def test_bookings_that_are_not_touched_are_not_moved(spark, scratch):
    booking = lambda i, amount, updated, batch: (i, 1, 1, "2024-01-01", "2024-01-03", 2, amount, "pending", 0, updated, batch)
    runs = [
        ([booking(i, float(i), 100, 0) for i in range(1, 50)], [(1, 60, "confirmed", None, None, None, 9, 0)]),
        ([booking(1, 7.0, 100, 1), booking(2, None, 200, 1), booking(60, 6.0, None, 1)], [(2, 3, None, 5.0, None, None, 9, 1), (3, 70, None, 5.0, None, None, 9, 1)]),
    ]
    state = BookingState(spark, scratch)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if a run touched too many bookings to broadcast
    try:
        for run, (bookings, updates) in enumerate(runs):
            before, after = state.merge(run, typed_bookings(spark.createDataFrame(bookings, BOOKING)), convert_types(spark.createDataFrame(updates, UPDATE)))
        plan = before._jdf.queryExecution().executedPlan().toString()
        found = [sorted((r.booking_id, r.status, r.total_amount) for r in rows.collect()) for rows in (before, after)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found[0] == [(1, "pending", 1.0), (2, "pending", 2.0), (3, "pending", 3.0)]
    assert found[1] == [(1, "pending", 1.0), (2, "pending", None), (3, "pending", 5.0), (60, "confirmed", 6.0)]
    assert "BroadcastHashJoin" in plan


def test_change_records_give_one_table_in_any_order(spark, scratch):
    landed = [(1, 1, 1, "2024-01-01", "2024-01-03", 2, 10.0, "pending", 0, 100, 0), (2, 1, 1, None, None, 2, 20.0, None, 0, 500, 0)]
    changes = [
        (1, 1, "confirmed", None, None, None, 200, 0), (2, 1, "cancelled", 5.0, None, None, 300, 0),
        (3, 1, " Confirmed", None, None, None, 300, 1), (4, 1, None, None, None, None, 400, 1),
        (5, 2, None, 7.0, None, None, 50, 1), (6, 9, "confirmed", None, None, None, 1, 1), (7, None, "pending", 1.0, None, None, 1, 1), (8, 1, "pending", 1.0, None, None, None, 1),
    ]
    bookings = typed_bookings(spark.createDataFrame(landed, BOOKING))
    some = lambda *ids: convert_types(spark.createDataFrame([c for c in changes if c[0] in ids], UPDATE))
    orders = {
        "at-once": [bookings, some(1, 2, 3, 4, 5, 6, 7, 8)],
        "newest-first": [some(3, 4, 8), bookings, some(2, 5, 7), some(1, 6), some(1, 3)],
    }
    for name, runs in orders.items():
        table = CurrentBookings(spark, f"{scratch}/{name}")
        for run, rows in enumerate(runs):
            table.upsert(run, rows)
        found = {r.booking_id: (r.status, r.total_amount, r.last_updated_at.timestamp(), r.update_count) for r in table.read().collect()}
        assert found == {1: ("confirmed", 5.0, 400, 4), 2: (None, 7.0, 500, 1)}, name


def test_bookings_before_any_change(spark, scratch):
    table = CurrentBookings(spark, f"{scratch}/table")
    table.upsert(0, typed_bookings(spark.createDataFrame([(1, 1, 1, None, None, 2, 10.0, "pending", 0, 100, 0)], BOOKING)))
    (row,) = table.read().collect()
    assert (row.status, row.total_amount, row.update_count) == ("pending", 10.0, 0)


def test_earned_revenue_follows_late_and_changed_bookings(spark, scratch):
    lake = Lake(scratch)
    booking = lambda i, start, end, amount, status="confirmed", batch=0: (i, 1, 1, start, end, 2, amount, status, 0, 5, batch)
    bookings = [
        booking(1, "2024-01-30", "2024-02-02", 30.0), booking(2, "2024-01-10", "2024-01-12", 20.0), booking(3, "2024-05-01", "2024-05-02", 7.0),
        booking(1, "2024-01-30", "2024-02-02", 30.0, batch=1), booking(4, "2024-02-01", "2024-02-03", 10.0, batch=2),
        booking(None, "2024-02-01", "2024-02-03", 99.0, batch=2),
    ]
    updates = [
        (1, 4, None, 40.0, None, None, 9, 0),  # lands before its booking
        (2, 3, "cancelled", None, None, None, 9, 1), (3, 2, None, None, "2024-01-31", "2024-02-02", 9, 1), (4, 2, None, 50.0, None, None, 7, 2),
        (3, 2, None, None, "2024-01-31", "2024-02-02", 9, 2),
    ]
    rows = {"bookings": spark.createDataFrame(bookings, BOOKING), "booking_updates": spark.createDataFrame(updates, UPDATE)}
    seen = []
    for batch in range(3):
        for entity, df in rows.items():
            land_and_refine(spark, df, lake, entity, [batch])
        assert EarnedRevenue(spark, lake).refresh()
        seen.append(sorted((r.month, r.bookings, r.nights, r.earned_revenue) for r in EarnedRevenue(spark, lake).read().collect()))
    assert seen[0] == [(1, 2, 4, 40.0), (2, 1, 1, 10.0), (5, 1, 1, 7.0)]
    assert seen[1] == [(1, 2, 3, 30.0), (2, 2, 2, 20.0)]
    assert seen[2] == [(1, 2, 3, 45.0), (2, 3, 4, 75.0)]
    assert not EarnedRevenue(spark, lake).refresh()
