"""Landing round trips, stored schemas and streaming queries over sf0.001."""

import os

from pyspark.sql import functions as F

from strata.plans import layers
from strata.plans.pipeline import ENTITIES
from tests.helpers import assert_matches_sql

LANDED = {e: layers._BRONZE_COLUMNS[e].split() for e in ENTITIES}


def test_landing_summary_matches_sql(spark, sf_small):
    assert_matches_sql(layers.land_source_entities(spark, sf_small), sf_small, layers.LANDING_SUMMARY_SQL)


def test_bronze_round_trips_every_entity(spark, sf_small):
    """Bronze holds the multiset of source rows on the landed columns."""
    for entity in ENTITIES:
        source = layers.source_table(spark, sf_small, entity)
        bronze = getattr(layers, f"bronze_ingest_{entity}")(spark, sf_small)
        cols = [c for c in LANDED[entity] if c != "created_at" or entity != "users"]
        left = bronze.select(*[F.col(c).cast(source.schema[c].dataType) for c in cols])
        right = source.select(*cols)
        assert left.exceptAll(right).count() == 0, entity
        assert right.exceptAll(left).count() == 0, entity
        assert bronze.where(F.col("file_path").isNull() | F.col("ingested_at").isNull()).count() == 0


def test_users_signup_text_denotes_the_source_instant(spark, sf_small):
    bronze = layers.bronze_ingest_users(spark, sf_small).select("user_id", F.col("created_at").cast("timestamp_ntz").alias("t"))
    source = layers.source_table(spark, sf_small, "users").select("user_id", F.col("created_at").alias("t"))
    assert bronze.exceptAll(source).count() == 0


def test_inferred_schema_types(spark, sf_small):
    rows = {(r["entity"], r["column_name"]): r["data_type"] for r in layers.landed_schema_inference(spark, sf_small).collect()}
    assert rows[("bookings", "booking_id")] == "BIGINT"
    assert rows[("bookings", "check_in")] == "STRING"
    assert rows[("payments", "paid_at")] == "DOUBLE"
    assert rows[("reviews", "is_deleted")] == "BOOLEAN"
    assert rows[("listings", "amenities")] == "ARRAY<STRING>"
    assert rows[("listings", "location")] == "STRUCT<lat: DOUBLE, lon: DOUBLE>"
    assert rows[("users", "created_at")] == "STRING"
    order = [c for (e, c) in rows if e == "bookings"]
    assert order == LANDED["bookings"]


def test_parquet_landing_keeps_source_types(spark, sf_small):
    df = layers.bronze_ingest_parquet_landing(spark, sf_small)
    types = dict(df.dtypes)
    assert types["guests_count"] == "int" and types["landing_batch"] == "int"
    source = layers.source_table(spark, sf_small, "bookings")
    assert df.drop("file_path", "file_modification_time", "ingested_at").exceptAll(source).count() == 0


def test_orc_landing_round_trips(spark, sf_small, scratch):
    from strata.plans.pipeline import bronze, read_bronze_table
    from strata.sources.lake import Lake
    from strata.sources.landing import land_entity

    lake = Lake(scratch)
    source = layers.source_table(spark, sf_small, "listings")
    land_entity(spark, source, lake.landing("listings"), fmt="orc")
    bronze(spark, lake, "listings", fmt="orc")
    rows = read_bronze_table(spark, lake, "listings")
    assert rows.drop("file_path", "file_modification_time", "ingested_at").exceptAll(source).count() == 0
    assert rows.count() == source.count()
