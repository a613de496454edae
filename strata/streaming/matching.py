"""Rows of two landing streams matched by key, whichever comes first.

Both streams are first reduced to one row per id by ``stream_dedup``, whose output
tables remember everything seen.  Each run then looks up new rows, and those still
waiting from earlier runs, among all rows of the other side.  What finds its match is
appended to the result, what doesn't goes on waiting in a table of its own, so it
survives restarts.  Progress is recorded last; a run that stops halfway is done anew
and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.paths import partition_values, path_exists

_LOG = "seen long"


def _newest(spark: SparkSession, folder: str, column: str) -> int:
    return max((int(v) for v in partition_values(spark, folder, column)), default=-1)


def _first_copies(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The output of a de-duplicating stream, empty before its first row."""
    schema = f"{schema}, commit_version long"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


class LandedMatches:
    """Rows of one stream with the row of another that has the same ``key``.

    ``rows`` and ``others`` are (output folder of ``stream_dedup``, its columns as DDL); their
    columns differ but for ``key``, which is unique in ``others``.  Rows with a NULL key match
    nothing and don't wait.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, rows: tuple[str, str], others: tuple[str, str]):
        self.spark, self.path, self.key, self.rows, self.others = spark, path, key, rows, others

    def _tried(self) -> DataFrame:
        """Every row that a finished run looked up: in which ``run``, and whether it was ``found``."""
        schema = f"{self.rows[1]}, {', '.join(c for c in self.others[1].split(', ') if c.split()[0] != self.key)}, run int, found boolean"
        newest = _newest(self.spark, f"{self.path}/log", "run")
        if newest < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows").where(F.col("run") <= newest)

    def read(self) -> DataFrame:
        """All matches, each once."""
        return self._tried().where("found").drop("run", "found")

    def waiting(self) -> DataFrame:
        """Rows whose match has not landed yet."""
        newest = _newest(self.spark, f"{self.path}/log", "run")
        tried = self._tried().where(~F.col("found") & (F.col("run") == newest))
        return tried.select(*self.spark.createDataFrame([], self.rows[1]).columns)

    def refresh(self) -> None:
        """Look up what both streams have written by now."""
        spark, run = self.spark, _newest(self.spark, f"{self.path}/log", "run")
        seen = spark.read.schema(_LOG).parquet(f"{self.path}/log/run={run}").first()["seen"] if run >= 0 else -1
        newest = _newest(spark, self.rows[0], "commit_version")
        version = F.col("commit_version")
        new = _first_copies(spark, *self.rows).where((version > seen) & (version <= newest) & F.col(self.key).isNotNull())
        due = new.drop("commit_version").unionByName(self.waiting())
        others = _first_copies(spark, *self.others).drop("commit_version").withColumn("found", F.lit(True))
        tried = due.join(others, self.key, "left").withColumn("found", F.col("found").isNotNull())
        tried.write.mode("overwrite").partitionBy("found").parquet(f"{self.path}/rows/run={run + 1}")
        log = spark.createDataFrame([(newest,)], _LOG)
        log.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/run={run + 1}")
