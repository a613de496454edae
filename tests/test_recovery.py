"""Landing, silver and reuse after late columns, lost progress, failures and changed sources."""

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import left_join_keyed
from strata.plans import layers
from strata.plans.pipeline import bronze, read_bronze_table, read_silver_table, run_job, silver
from strata.sources.lake import Lake
from strata.sources.schema_store import infer_and_store, stored_schema
from strata.streaming.silver import ProgressMismatch, latest_version, refine_to_silver
from strata.streaming.bronze import bronze_schema


def drop_lines(spark, folder, *lines):
    """Add one file with these lines."""
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


@pytest.mark.parametrize("batch", ["", "/batch_00"])
def test_column_of_a_later_file_in_a_known_folder_is_kept(spark, scratch, batch):
    lake = Lake(scratch)
    drop_lines(spark, lake.landing("trips") + batch, '{"trip_id": 1}')
    bronze(spark, lake, "trips")
    drop_lines(spark, lake.landing("trips") + batch, '{"trip_id": 2, "channel": "web"}')
    bronze(spark, lake, "trips")
    rows = read_bronze_table(spark, lake, "trips").select("trip_id", "channel").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, "web")]


def test_malformed_line_stores_no_schema(spark, scratch):
    # The broken line is made up for this test.
    drop_lines(spark, f"{scratch}/in/batch_00", '{"trip_id": 1}', '{"trip_id": ')
    with pytest.raises(Exception):
        infer_and_store(spark, f"{scratch}/in", f"{scratch}/store")
    assert stored_schema(spark, f"{scratch}/store") is None


def test_backlog_becomes_several_commits_and_silver_needs_its_progress(spark, scratch):
    lake = Lake(scratch)
    for n in range(3):
        drop_lines(spark, lake.landing("trips") + f"/batch_0{n}", f'{{"trip_id": {n}}}')
    run_job(spark, lake, "trips", max_files_per_trigger=1)
    assert latest_version(spark, lake.silver("trips", 0)) == 2
    schema = bronze_schema(stored_schema(spark, lake.schema_store("trips")))
    spark.createDataFrame([], "x int").write.parquet(f"{scratch}/empty")
    with pytest.raises(ProgressMismatch):
        refine_to_silver(spark, lake.bronze("trips"), schema, lake.silver("trips", 0), f"{scratch}/empty")
    assert read_silver_table(spark, lake, "trips").count() == 3


def test_shared_lake_survives_a_failed_stage_and_sees_new_sources(spark, scratch, monkeypatch):
    source = f"{scratch}/source"
    rows = lambda n: spark.range(n).select(F.col("id").alias("host_id"))
    rows(5).write.parquet(f"{source}/hosts.parquet")

    def fail(*_):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(layers, "silver", fail)
    with pytest.raises(RuntimeError):
        layers.shared_lake(spark, source, ["hosts"])
    monkeypatch.setattr(layers, "silver", silver)
    lake = layers.shared_lake(spark, source, ["hosts"])
    assert read_bronze_table(spark, lake, "hosts").count() == read_silver_table(spark, lake, "hosts").count() == 5
    rows(2).write.mode("append").parquet(f"{source}/hosts.parquet")
    assert read_silver_table(spark, layers.shared_lake(spark, source, ["hosts"]), "hosts").count() == 7


def test_keyed_join_is_one_join_that_spreads_null_keys(spark):
    left = spark.range(1000).select(F.when(F.col("id") < 10, F.col("id")).alias("k"), F.col("id").alias("v"))
    right = spark.range(20).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    joined = left_join_keyed(left, right, "k")
    assert joined.columns == ["k", "v", "w"] and joined.count() == 1000
    assert {tuple(r) for r in joined.where("w is not null").collect()} == {(i, i, 2 * i) for i in range(10)}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
