"""Bronze rows to the silver table, one commit per micro-batch.

The bronze table is read as a stream; every micro-batch is refined by the
schema-driven silver rules (:mod:`strata.functions.refine`) and written in
``foreachBatch`` as partition ``commit_version=<batch id>`` (and, when a time
column is named, under ``period=<yyyymm>`` so month-bound readers prune whole
folders).  The write uses dynamic partition overwrite, so a micro-batch that
is replayed after a crash replaces its own earlier partial output instead of
adding to it.  After the data, one row per commit is recorded in the
``_commits`` log; readers of changes stop at the newest recorded commit, so a
half-written batch is never read as committed.

Rows can be taken back or changed by corrections (:mod:`strata.streaming.corrections`),
which every reader of silver applies.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.refine import refine
from strata.functions.temporal import parse_iso_instant, period_of
from strata.session import prepare_writes
from strata.sources.paths import file_names, partition_values, path_exists
from strata.sources.schema_store import untyped_columns
from strata.sources.tables import create_table_like
from strata.streaming.bronze import MAX_FILE_AGE
from strata.streaming.corrections import (
    COMMIT_VERSION,
    Correction,
    apply_corrections,
    apply_takebacks,
    corrections,
    latest_correction,
    record_correction,
)

PERIOD = "period"
_COMMIT_LOG = "_commits"
_SCHEMA_FILE = "_schema"
_CORRECTIONS = "_corrections"
_COMMIT_SCHEMA = StructType(
    [
        StructField("schema_json", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)
_SCHEMA_ROW = StructType([StructField("schema_json", StringType(), False)])


class ProgressMismatch(RuntimeError):
    """Silver data and its stream progress disagree; refuse to run."""


def period_column(df: DataFrame, time_column: str):
    """``yyyymm`` of a time column of any landed encoding (NULL when unknown)."""
    data_type = df.schema[time_column].dataType
    c = F.col(time_column)
    if isinstance(data_type, StringType):
        c = parse_iso_instant(c)
    elif not isinstance(data_type, (TimestampType, DateType)):
        c = c.cast("timestamp")
    return period_of(c)


def partition_columns(time_column: str | None) -> list[str]:
    return [PERIOD, COMMIT_VERSION] if time_column else [COMMIT_VERSION]


def silver_schema(refined: StructType, time_column: str | None) -> StructType:
    fields = list(refined.fields)
    if time_column:
        fields.append(StructField(PERIOD, IntegerType(), True))
    fields.append(StructField(COMMIT_VERSION, LongType(), True))
    return StructType(fields)


def commit_log(spark: SparkSession, silver_dir: str) -> DataFrame | None:
    path = f"{silver_dir}/{_COMMIT_LOG}"
    if not path_exists(spark, path):
        return None
    schema = StructType(list(_COMMIT_SCHEMA.fields) + [StructField(COMMIT_VERSION, LongType(), True)])
    return spark.read.schema(schema).parquet(path)


def latest_version(spark: SparkSession, silver_dir: str) -> int | None:
    """Newest recorded commit of a silver table; None before the first.

    Answered from the commit log's folder names, without reading data.
    """
    versions = [int(v) for v in partition_values(spark, f"{silver_dir}/{_COMMIT_LOG}", COMMIT_VERSION)]
    return max(versions) if versions else None


def _stored_schema(spark: SparkSession, silver_dir: str, version: int | None = None) -> StructType | None:
    """Silver's schema as recorded by commit ``version`` (the newest when None)."""
    version = latest_version(spark, silver_dir) if version is None else version
    if version is not None:
        row = spark.read.schema(_SCHEMA_ROW).parquet(f"{silver_dir}/{_COMMIT_LOG}/{COMMIT_VERSION}={version}").collect()
        if row:
            return StructType.fromJson(json.loads(row[0][0]))
    path = f"{silver_dir}/{_SCHEMA_FILE}"
    if path_exists(spark, path):
        row = spark.read.schema(_SCHEMA_ROW).parquet(path).collect()
        if row:
            return StructType.fromJson(json.loads(row[0][0]))
    return None


def read_silver(
    spark: SparkSession, silver_dir: str, up_to_version: int | None = None, up_to_correction: int | None = None
) -> DataFrame:
    """Silver rows of recorded commits, corrected, read with the newest (widest) schema."""
    newest = latest_version(spark, silver_dir)
    schema = _stored_schema(spark, silver_dir, newest)
    if schema is None:
        raise FileNotFoundError(f"no silver table at {silver_dir}")
    if newest is None:
        return spark.createDataFrame([], schema)
    bound = newest if up_to_version is None else min(newest, up_to_version)
    found = corrections(spark, f"{silver_dir}/{_CORRECTIONS}")
    if up_to_correction is not None:
        found = [c for c in found if c.number <= up_to_correction]
    rows = apply_corrections(spark.read.schema(schema).parquet(silver_dir), found, schema)
    return rows.where(F.col(COMMIT_VERSION) <= F.lit(bound))


def newest_correction(spark: SparkSession, silver_dir: str) -> int:
    """Number of silver's newest correction; 0 for none."""
    return latest_correction(spark, f"{silver_dir}/{_CORRECTIONS}")


def corrected_rows(spark: SparkSession, silver_dir: str, after: int) -> DataFrame:
    """Rows that corrections later than ``after`` took back, and those they put in."""
    before = read_silver(spark, silver_dir, up_to_correction=after)
    changed = before.limit(0)
    for correction in corrections(spark, f"{silver_dir}/{_CORRECTIONS}", after):
        changed = changed.unionByName(before.where(correction.takes_back())).unionByName(correction.rows(spark, before.schema))
    return changed


def replacement_rows(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver rows that a correction changed, as they are now."""
    schema = read_silver(spark, silver_dir).schema
    return apply_corrections(spark.createDataFrame([], schema), corrections(spark, f"{silver_dir}/{_CORRECTIONS}"), schema)


def correct_silver(spark: SparkSession, silver_dir: str, condition: str, change: Callable[[DataFrame], DataFrame] | None = None) -> bool:
    """Take back silver rows that meet ``condition`` (SQL), or put ``change`` of them in their place.

    Returns whether there were any.  Changed rows keep their commit.  Rows of later commits
    are not concerned.  A changed time column needs a new ``period``, which ``change`` sets.
    """
    met = read_silver(spark, silver_dir).where(condition)
    if met.isEmpty():
        return False
    rows = None if change is None else change(met)
    parts = [c for c in (PERIOD, COMMIT_VERSION) if c in met.columns]
    record_correction(spark, f"{silver_dir}/{_CORRECTIONS}", condition, latest_version(spark, silver_dir), rows, parts)
    return True


def change_feed(spark: SparkSession, silver_dir: str, starting_version: int, ending_version: int | None = None) -> DataFrame:
    """Rows committed at or after ``starting_version`` (inclusive), no end bound
    unless ``ending_version`` is given.  A partition filter: only the folders of
    those commits are read."""
    rows = read_silver(spark, silver_dir, ending_version)
    return rows.where(F.col(COMMIT_VERSION) >= F.lit(starting_version))


def _record_commit(spark: SparkSession, silver_dir: str, version: int, schema: StructType) -> None:
    (
        spark.createDataFrame([(schema.json(),)], _SCHEMA_ROW)
        .withColumn("committed_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(f"{silver_dir}/{_COMMIT_LOG}/{COMMIT_VERSION}={version}")
    )


def _newest_batch(spark: SparkSession, log_dir: str) -> int:
    """Newest batch id in a log folder of a stream checkpoint; -1 for none."""
    return max((int(name) for name in file_names(spark, log_dir) if name.isdigit()), default=-1)


def _check_progress(spark: SparkSession, silver_dir: str, checkpoint_dir: str) -> None:
    """Silver may be one batch ahead of its stream, which a crash leaves; that batch
    was planned in the checkpoint and is replayed over itself."""
    newest = latest_version(spark, silver_dir)
    planned, finished = (_newest_batch(spark, f"{checkpoint_dir}/{log}") for log in ("offsets", "commits"))
    if newest is not None and (planned < newest or finished < newest - 1):
        raise ProgressMismatch(f"silver {silver_dir} has commit {newest}, which the stream progress at {checkpoint_dir} lacks")
    if finished >= 0 and newest is None:
        raise ProgressMismatch(f"stream progress {checkpoint_dir} exists but silver {silver_dir} has no commits")


def refine_to_silver(
    spark: SparkSession,
    bronze_dir: str,
    bronze_schema: StructType,
    silver_dir: str,
    checkpoint_dir: str,
    time_column: str | None = None,
    strict_dates: bool = False,
    max_files_per_trigger: int | None = None,
    after_write: Callable[[int], None] | None = None,
    taken_back: list[Correction] | None = None,
) -> int | None:
    """Refine bronze rows not yet processed into silver, then stop.

    Bronze rows ``taken_back`` by corrections are left out.

    Returns the newest silver commit version.  ``after_write`` is called with
    the version after a batch's data is written and before it is recorded
    (a hook for metrics or fault drills).
    """
    prepare_writes(spark)
    _check_progress(spark, silver_dir, checkpoint_dir)
    source = (
        spark.readStream.schema(bronze_schema)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = apply_takebacks(source.parquet(bronze_dir), taken_back or [])
    refined = refine(rows, strict_dates=strict_dates)
    if time_column:
        refined = refined.withColumn(PERIOD, period_column(refined, time_column))
    target_schema = silver_schema(
        StructType([f for f in refined.schema.fields if f.name != PERIOD]), time_column
    )
    if create_table_like(spark, silver_dir, target_schema, partition_columns(time_column)):
        spark.createDataFrame([(target_schema.json(),)], _SCHEMA_ROW).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{silver_dir}/{_SCHEMA_FILE}")
    parts = partition_columns(time_column)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.drop(*untyped_columns(bronze_schema)).withColumn(COMMIT_VERSION, F.lit(batch_id).cast("long"))
        if time_column:
            # One file per month folder instead of one per (task, month);
            # adaptive execution splits a month that holds most of the batch.
            out = out.hint("rebalance", PERIOD)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(silver_dir)
        )
        if after_write is not None:
            after_write(batch_id)
        _record_commit(spark, silver_dir, batch_id, target_schema)

    query = (
        refined.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, silver_dir)
