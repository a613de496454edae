"""Columns that get values late, values that don't fit, and folders that land while bronze starts."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.pipeline import bronze, read_bronze_table, read_gold, read_silver_table, run_job
from strata.sources.lake import Lake
from strata.streaming import bronze as bronze_stream


def land(spark, lake, batch, *lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{lake.landing('bookings')}/batch_{batch:02d}")


def test_a_column_takes_the_type_of_its_first_values(spark, scratch):
    lake = Lake(scratch)
    row = '{{"booking_id": {}, "user_id": {}, "total_amount": {}, "created_at": {}, "note": null}}'.format
    land(spark, lake, 0, row(1, "null", "null", "null"))
    assert run_job(spark, lake, "bookings").count() == 0
    assert read_silver_table(spark, lake, "bookings").where("is_invalid").count() == 1
    land(spark, lake, 1, row(2, 5, "null", 1704067200), row("null", 5, "null", 1704067201))
    assert [tuple(r) for r in run_job(spark, lake, "bookings").collect()] == [(2024, 1, 1, None)]
    land(spark, lake, 2, row(3, 5, 2.5, 1704067202))
    run_job(spark, lake, "bookings")
    assert [tuple(r) for r in read_gold(spark, lake).collect()] == [(2024, 1, 2, 2.5)]
    silver = read_silver_table(spark, lake, "bookings")
    types = dict(silver.dtypes)
    assert (types["created_at"], types["total_amount"], types["user_id"], types["note"]) == ("timestamp", "double", "bigint", "string")
    assert sorted((r.booking_id or 0, r.user_id, r.is_invalid) for r in silver.collect()) == [(0, 5, True), (1, None, True), (2, 5, False), (3, 5, False)]


def test_a_folder_that_lands_after_inference_waits_for_the_next_run(spark, scratch, monkeypatch):
    lake = Lake(scratch)
    land(spark, lake, 0, '{"booking_id": 1}')
    infer = bronze_stream.infer_and_store

    def infer_then_land(*args):
        schema = infer(*args)
        land(spark, lake, 1, '{"booking_id": 2, "channel": "web"}')
        return schema

    with monkeypatch.context() as patch:
        patch.setattr(bronze_stream, "infer_and_store", infer_then_land)
        bronze(spark, lake, "bookings")
    assert read_bronze_table(spark, lake, "bookings").count() == 1
    bronze(spark, lake, "bookings")
    assert sorted((r.booking_id, r.channel) for r in read_bronze_table(spark, lake, "bookings").collect()) == [(1, None), (2, "web")]


def test_misfit_values_are_kept_beside_their_row(spark, scratch):
    lake = Lake(scratch)
    land(spark, lake, 0, '{"booking_id": 1, "amount": 1.5, "place": {"lat": 1.0, "name": "a"}, "tags": ["x"]}')
    bronze(spark, lake, "bookings", rescue=True)
    # The misfits and the broken line are made up for this test.
    land(
        spark, lake, 1,
        '{"booking_id": "two", "amount": null, "place": {"lat": "north", "name": "b"}, "tags": []}',
        '{"booking_id": 3, "amount": 2, "place": null, "tags": ["y"], "channel": "web"}',
        '{"booking_id": 4, "amount": ',
        "",
    )
    bronze(spark, lake, "bookings", rescue=True)
    found = {(r.booking_id, r.amount, r.channel, r._rescued_data) for r in read_bronze_table(spark, lake, "bookings").collect()}
    assert found == {
        (1, 1.5, None, None),
        (None, None, None, '{"booking_id":"two","place":{"lat":"north","name":"b"}}'),
        (3, 2.0, "web", None),
        (None, None, None, '{"_corrupt_record":"{\\"booking_id\\": 4, \\"amount\\": "}'),
    }


def test_only_lines_with_misfits_are_looked_at_value_by_value(spark):
    # The misfits are made up for this test.
    lines = ['{"id": 1, "size": 2.5}', '{"size": "big", "id": 1.5}', '{"id": 99999999999999999999}', "[1]", '{"id": null}']
    schema = StructType().add("id", "long").add("size", "double").add("_rescued_data", "string")
    landed = spark.createDataFrame([(line,) for line in lines], "value string").withColumns(
        {name: F.lit(None) for name in bronze_stream.LINEAGE.fieldNames()}
    )
    rows = bronze_stream.rescue_misfits(landed, schema)
    assert [tuple(r)[:3] for r in rows.collect()] == [
        (1, 2.5, None),
        (None, None, '{"size":"big","id":1.5}'),
        (None, None, '{"id":99999999999999999999}'),
        (None, None, '{"_corrupt_record":"[1]"}'),
        (None, None, None),
    ]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"CASE WHEN [^\n]* THEN from_json\(MapType\(StringType,VariantType", plan)


def test_misfits_stop_a_run_that_does_not_rescue_them(spark, scratch):
    lake = Lake(scratch)
    land(spark, lake, 0, '{"booking_id": 1}')
    bronze(spark, lake, "bookings")
    land(spark, lake, 1, '{"booking_id": "two"}')
    with pytest.raises(Exception):
        bronze(spark, lake, "bookings")
