"""Gold tables made from declared columns, and what their refreshes read."""

from strata.operators.incremental import GoldTable
from strata.plans.gold import MONTHLY_SCHEMA
from strata.plans.pipeline import bronze, gold, silver
from strata.sources.lake import Lake
from strata.sources.landing import land_entity
from strata.sources.tables import create_typed_table, read_table

JAN, FEB = 1704067200, 1706745600


def test_a_typed_table_is_created_once(spark, scratch):
    assert create_typed_table(spark, f"{scratch}/t", "year INT, total DOUBLE")
    spark.createDataFrame([(2024, 1.5)], "year int, total double").write.mode("append").parquet(f"{scratch}/t")
    assert not create_typed_table(spark, f"{scratch}/t", "year INT, total DOUBLE")
    assert [tuple(r) for r in read_table(spark, f"{scratch}/t").collect()] == [(2024, 1.5)]


def test_a_new_gold_table_has_its_declared_columns(spark, scratch):
    table = GoldTable(f"{scratch}/gold", MONTHLY_SCHEMA, ["year", "month"])
    for _ in range(2):
        table.ensure(spark)
    assert table.read(spark).dtypes == [("year", "int"), ("month", "int"), ("total_count", "bigint"), ("total_revenue", "double")]
    assert spark.read.parquet(table.snapshot_path(0)).dtypes == table.read(spark).dtypes


def test_a_refresh_reads_touched_months_only(spark, scratch):
    lake = Lake(scratch)
    rows = [(1, 1.0, JAN, 0), (2, 1.0, JAN, 0), (3, 1.0, FEB, 0), (4, 1.0, FEB, 1)]
    bookings = spark.createDataFrame(rows, "booking_id long, total_amount double, created_at long, landing_batch int")
    read = []
    for batch in (0, 1):
        land_entity(spark, bookings, lake.landing("bookings"), batches=[batch])
        bronze(spark, lake, "bookings")
        silver(spark, lake, "bookings")
        done = gold(spark, lake, measure=True)
        read.append((done.commits, done.rows_read))
    assert read == [(1, 3), (1, 2)]
