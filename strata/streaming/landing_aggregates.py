"""Streaming queries straight over the landing stream.

* ``stream_monthly_counts`` keeps bookings count and revenue per month as
  Structured Streaming state.  No watermark: late rows update their old month
  and nothing is dropped for lateness; the state holds one row per month.
  After each micro-batch the months it changed (update output mode) are
  upserted into a snapshot table, so the table is current after every batch
  and survives restarts through the checkpoint.
* ``stream_dedup`` emits each booking id once.  The ids already emitted are
  the output table itself, so a restart never emits one again; a micro-batch
  replayed after a crash rewrites only its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import epoch_seconds_to_timestamp
from strata.operators.incremental import GoldTable
from strata.operators.latest import pick_per_key
from strata.plans.gold import MONTHLY_SCHEMA
from strata.session import prepare
from strata.sources.paths import path_exists
from strata.sources.schema_store import infer_and_store, untyped_columns
from strata.streaming.bronze import landing_stream

DEDUP_COLUMNS = ["user_id", "property_id", "total_amount", "status", "created_at"]


def stream_monthly_counts(
    spark: SparkSession, landing_dir: str, schema_store_dir: str, checkpoint_dir: str, table_dir: str
) -> GoldTable:
    """Run the streaming monthly aggregate over what has landed, then stop."""
    prepare(spark)
    schema = infer_and_store(spark, landing_dir, schema_store_dir)
    rows = landing_stream(spark, landing_dir, schema)
    ts = epoch_seconds_to_timestamp(F.col("created_at"))
    monthly = (
        rows.where(F.col("created_at").isNotNull())
        .groupBy(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"))
        .agg(F.count("booking_id").alias("total_count"), F.sum("total_amount").alias("total_revenue"))
    )
    table = GoldTable(table_dir, MONTHLY_SCHEMA, ["year", "month"])
    table.ensure(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _, done = table.progress(spark)
        if batch_id <= done:
            return
        table.commit(spark, batch, batch_id)

    query = (
        monthly.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def first_copies(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Within one micro-batch: per id the copy from its smallest landing batch,
    per-column greatest non-NULL value among tied copies."""
    keyed = batch.where(F.col(key).isNotNull())
    return pick_per_key(keyed, [key], [-F.col("landing_batch")], columns + ["landing_batch"])


def stream_dedup(
    spark: SparkSession,
    landing_dir: str,
    schema_store_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    key: str = "booking_id",
    columns: list[str] = DEDUP_COLUMNS,
    batch_column: str = "landing_batch",
) -> None:
    """Run the de-duplicating stream over what has landed, then stop.

    Writes ``key``, ``columns`` and the landing batch (as ``batch_column``) of each id once; rows
    without an id all pass."""
    prepare(spark)
    schema = infer_and_store(spark, landing_dir, schema_store_dir)
    rows = landing_stream(spark, landing_dir, schema).select(
        key, *columns, F.col("landing_batch").cast("int").alias("landing_batch")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch, key, columns)
        if path_exists(spark, output_dir):
            # Only emitted ids that occur in this micro-batch matter: the
            # semi-join keeps the history scan to one column and lets the
            # batch's ids be broadcast, so the history is never shuffled.
            emitted = (
                spark.read.parquet(output_dir)
                .where((F.col("commit_version") < batch_id) & F.col(key).isNotNull())
                .select(key)
            )
            seen = emitted.join(fresh.select(key), key, "left_semi")
            fresh = fresh.join(seen, key, "left_anti")
        keyless = batch.where(F.col(key).isNull())
        out = fresh.select(key, *columns, "landing_batch").unionByName(keyless)
        (
            out.drop(*untyped_columns(schema))
            .withColumnRenamed("landing_batch", batch_column)
            .withColumn("commit_version", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("commit_version")
            .parquet(output_dir)
        )

    query = (
        rows.writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
