"""Corrections to tables that are only ever appended to.

A correction takes back the rows that meet a condition and may put other rows in
their place.  Nothing is rewritten or deleted: the new rows are written first, then
the condition is recorded, and readers apply all recorded corrections in order.  So a
correction counts as a whole or not at all, and a rerun after a crash starts it anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.sources.paths import partition_values, path_exists

COMMIT_VERSION = "commit_version"
_RECORD = StructType([StructField("condition", StringType(), False), StructField("up_to_version", LongType(), True)])


@dataclass(frozen=True)
class Correction:
    number: int
    condition: str
    up_to_version: int | None
    rows_dir: str

    def takes_back(self) -> Column:
        """Whether this correction takes back a row; never NULL."""
        met = F.coalesce(F.expr(self.condition), F.lit(False))
        return met if self.up_to_version is None else met & (F.col(COMMIT_VERSION) <= self.up_to_version)

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The rows put in place of those taken back."""
        if not path_exists(spark, self.rows_dir):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.rows_dir)


def latest_correction(spark: SparkSession, log_dir: str) -> int:
    """Number of the newest correction; 0 before the first."""
    return max((int(n) for n in partition_values(spark, f"{log_dir}/log", "correction")), default=0)


def corrections(spark: SparkSession, log_dir: str, after: int = 0) -> list[Correction]:
    """Recorded corrections with a number above ``after``, oldest first."""
    if latest_correction(spark, log_dir) <= after:
        return []
    schema = StructType([*_RECORD.fields, StructField("correction", LongType(), True)])
    found = spark.read.schema(schema).parquet(f"{log_dir}/log").where(F.col("correction") > after).collect()
    return [
        Correction(r["correction"], r["condition"], r["up_to_version"], f"{log_dir}/rows/{r['correction']}")
        for r in sorted(found, key=lambda r: r["correction"])
    ]


def record_correction(
    spark: SparkSession,
    log_dir: str,
    condition: str,
    up_to_version: int | None = None,
    rows: DataFrame | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Take back rows that meet ``condition`` (SQL), up to a commit if one is given, and add ``rows``."""
    number = latest_correction(spark, log_dir) + 1
    if rows is not None:
        rows.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{log_dir}/rows/{number}")
    record = spark.createDataFrame([(condition, up_to_version)], _RECORD)
    record.coalesce(1).write.mode("overwrite").parquet(f"{log_dir}/log/correction={number}")
    return number


def apply_takebacks(rows: DataFrame, found: list[Correction]) -> DataFrame:
    """``rows``, which may be a stream, without those that the corrections take back."""
    for correction in found:
        rows = rows.where(~correction.takes_back())
    return rows


def apply_corrections(rows: DataFrame, found: list[Correction], schema: StructType) -> DataFrame:
    """``rows`` as they stand after the corrections."""
    for correction in found:
        rows = rows.where(~correction.takes_back()).unionByName(correction.rows(rows.sparkSession, schema))
    return rows
