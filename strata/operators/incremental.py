"""Aggregate tables kept current by recomputing only the groups that changed.

A gold table is a sequence of snapshots ``snapshot=<k>`` plus a small ``_log``
table whose newest row says which snapshot is current and which silver commit
it covers (its *progress*).  A refresh:

1. reads its own progress ``p`` and silver's newest commit ``v`` (nothing to
   do when ``v == p``);
2. finds the groups touched by silver commits ``p+1 .. v`` (the change feed);
3. recomputes exactly those groups from all silver rows up to ``v``, reading
   only the ``period`` folders of the touched months;
4. writes snapshot ``k+1`` as the upsert of the recomputed groups into
   snapshot ``k``, with the change rows of that upsert in ``_changes``;
5. records ``k+1`` and ``v`` in the log last.

Progress is gold's own, not silver's newest commit, so commits landed while
gold was not run are never skipped.  A crash before step 5 leaves the old
snapshot current and the rerun rewrites ``k+1``.  Snapshots are never
overwritten while they are read.

Groups leave the table only when corrections to silver took back all their rows.
The groups of rows that corrections changed since the last refresh are recomputed
like those of new commits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from strata.operators.upsert import DELETE, check_unique_keys, merge_upsert, upsert_changes
from strata.session import prepare
from strata.sources.paths import partition_values, path_exists
from strata.sources.tables import create_typed_table
from strata.streaming.silver import COMMIT_VERSION, PERIOD, corrected_rows, latest_version, newest_correction, read_silver

_LOG_ROW = StructType([StructField("silver_version", LongType(), False), StructField("correction", LongType(), True)])
_LOG_SCHEMA = StructType(list(_LOG_ROW.fields) + [StructField("snapshot", IntegerType(), True)])


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda acc, k: acc & left[k].eqNullSafe(right[k]), keys[1:], left[keys[0]].eqNullSafe(right[keys[0]]))


def semi_join(rows: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (NULL-safe) is in ``keys_df``."""
    return rows.join(keys_df, _null_safe_match(rows, keys_df, keys), "left_semi")


@dataclass
class GoldTable:
    """A snapshot-versioned aggregate table at ``path`` keyed by ``keys``."""

    path: str
    schema: StructType
    keys: list[str]

    @property
    def _log(self) -> str:
        return f"{self.path}/_log"

    def snapshot_path(self, k: int) -> str:
        return f"{self.path}/snapshot={k}"

    def ensure(self, spark: SparkSession) -> None:
        """Create the table with its declared schema if absent (snapshot 0)."""
        if path_exists(spark, self._log):
            return
        create_typed_table(spark, self.snapshot_path(0), self.schema.toDDL())
        self._record(spark, 0, -1, 0)

    def _record(self, spark: SparkSession, snapshot: int, silver_version: int, correction: int) -> None:
        (
            spark.createDataFrame([(silver_version, correction)], _LOG_ROW)
            .withColumn("committed_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self._log}/snapshot={snapshot}")
        )

    def _progress(self, spark: SparkSession) -> tuple[int, int, int]:
        """(current snapshot, silver commit it covers, newest silver correction it has)."""
        snapshots = [int(v) for v in partition_values(spark, self._log, "snapshot")]
        if not snapshots:
            return -1, -1, 0
        current = max(snapshots)
        row = spark.read.schema(_LOG_ROW).parquet(f"{self._log}/snapshot={current}").first()
        return (current, row["silver_version"], row["correction"] or 0) if row else (current, -1, 0)

    def progress(self, spark: SparkSession) -> tuple[int, int]:
        """(current snapshot, silver commit it covers; -1 for none)."""
        return self._progress(spark)[:2]

    def corrections_seen(self, spark: SparkSession) -> int:
        """The newest correction of silver that the table has."""
        return self._progress(spark)[2]

    def recomputed(self, spark: SparkSession, snapshot: int) -> DataFrame:
        """The groups that were computed anew for ``snapshot``."""
        path = f"{self.path}/_staging/snapshot={snapshot}"
        return spark.read.schema(self.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        k, _ = self.progress(spark)
        if k < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.snapshot_path(k))

    def changes(self, spark: SparkSession, snapshot: int | None = None) -> DataFrame:
        """Change rows recorded by the upsert that made ``snapshot`` (all when None)."""
        path = f"{self.path}/_changes"
        schema = StructType(
            list(self.schema.fields)
            + [StructField("change_type", StringType(), True), StructField(COMMIT_VERSION, LongType(), True)]
        )
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(path)
        return df if snapshot is None else df.where(F.col(COMMIT_VERSION) == F.lit(snapshot))

    def commit(
        self,
        spark: SparkSession,
        recomputed: DataFrame,
        silver_version: int,
        check_keys: bool = False,
        touched: DataFrame | None = None,
        correction: int = 0,
    ) -> int:
        """Upsert ``recomputed`` into a new snapshot and record it; returns it.

        Of the ``touched`` groups (keys), those that ``recomputed`` lacks leave the table."""
        k, _ = self.progress(spark)
        new_k = k + 1
        staged = f"{self.path}/_staging/snapshot={new_k}"
        recomputed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(staged)
        source = spark.read.schema(self.schema).parquet(staged)
        if check_keys:
            check_unique_keys(source, self.keys)
        target = self.read(spark)
        changes = upsert_changes(target, source, self.keys, new_k).drop(COMMIT_VERSION)
        if touched is not None:
            emptied = touched.join(source, _null_safe_match(touched, source, self.keys), "left_anti")
            changes = changes.unionByName(semi_join(target, emptied, self.keys).withColumn("change_type", F.lit(DELETE)))
            target = target.join(emptied, _null_safe_match(target, emptied, self.keys), "left_anti")
        merge_upsert(target, source, self.keys).write.mode("overwrite").parquet(self.snapshot_path(new_k))
        changes.write.mode("overwrite").parquet(f"{self.path}/_changes/{COMMIT_VERSION}={new_k}")
        self._record(spark, new_k, silver_version, correction)
        return new_k


@dataclass
class Aggregate:
    """What a gold table computes from silver rows.

    ``rows`` turns silver rows into rows holding the key columns and the
    measure inputs (filters included).  ``measures`` are aggregate columns
    over them.  ``month_bound`` says every group lies in the calendar month of
    silver's ``period`` column, so the recompute may prune by it; with an
    ``entity_key``, the key columns then include ``year`` and ``month``.
    """

    keys: list[str]
    schema: StructType
    rows: Callable[[DataFrame], DataFrame]
    measures: Callable[[], list[Column]]
    month_bound: bool = True
    entity_key: str | None = None
    entity_rows: Callable[[DataFrame], DataFrame] | None = None

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.measures())


def full_recompute(silver: DataFrame, spec: Aggregate) -> DataFrame:
    """The aggregate over every silver row, the reference for incremental runs."""
    if spec.entity_rows is not None:
        return spec.aggregate(spec.rows(spec.entity_rows(silver)))
    return spec.aggregate(spec.rows(silver))


def _touched_periods(new_rows: DataFrame) -> list[int | None]:
    """Months among the rows, one number each however many rows there are."""
    return [r[0] for r in new_rows.select(PERIOD).distinct().collect()]


def _prune(rows: DataFrame, periods: list[int | None]) -> DataFrame:
    """Rows of these months only, as a filter on silver's month folders."""
    known = [p for p in periods if p is not None]
    cond = F.col(PERIOD).isin(known) if known else F.lit(False)
    if len(known) != len(periods):
        cond = cond | F.col(PERIOD).isNull()
    return rows.where(cond)


@dataclass
class RefreshResult:
    """What a refresh did; ``rows_read`` only where it was measured."""

    snapshot: int
    silver_version: int
    refreshed: bool
    commits: int = 0
    rows_read: int | None = None


def refresh(
    spark: SparkSession,
    silver_dir: str,
    gold: GoldTable,
    spec: Aggregate,
    since: str = "progress",
    measure: bool = False,
) -> RefreshResult:
    """Bring ``gold`` up to silver's newest commit.

    ``since="progress"`` (default) recomputes groups touched after gold's own
    progress.  ``since="newest"`` recomputes only the groups found in silver's
    newest commit, whatever gold covered before.  ``measure`` counts the silver rows that the
    recompute reads, while it runs.
    """
    prepare(spark)
    gold.ensure(spark)
    snapshot, done = gold.progress(spark)
    newest = latest_version(spark, silver_dir)
    seen, correction = gold.corrections_seen(spark), newest_correction(spark, silver_dir)
    if newest is None or (since == "progress" and newest <= done and correction <= seen):
        return RefreshResult(snapshot, done, False)
    start = done + 1 if since == "progress" else newest
    silver = read_silver(spark, silver_dir, newest)
    new_rows = silver.where(F.col(COMMIT_VERSION) >= F.lit(start))
    corrected = correction > seen
    if corrected:
        new_rows = new_rows.unionByName(corrected_rows(spark, silver_dir, seen))
    prunable = spec.month_bound and PERIOD in silver.columns
    read = Observation() if measure and spec.entity_key is None else None

    if spec.entity_key is None:
        touched = spec.rows(new_rows).select(*spec.keys).distinct()
        scope = _prune(silver, _touched_periods(new_rows)) if prunable else silver
        if read:
            scope = scope.observe(read, F.count(F.lit(1)).alias("rows"))
        # Groups meet the touched ones once they are summed up: rows of a large month would all go to one task.
        recomputed = semi_join(spec.aggregate(spec.rows(scope)), touched, spec.keys)
    elif corrected:
        # A row taken back can give way to an older copy in any group.
        touched, recomputed = gold.read(spark).select(*spec.keys), full_recompute(silver, spec)
    else:
        recomputed = _refresh_entities(silver, new_rows, spec, start, prunable)
    k = gold.commit(spark, recomputed, newest, touched=touched if corrected else None, correction=correction)
    return RefreshResult(k, newest, True, newest - start + 1, read.get["rows"] if read else None)


def _refresh_entities(silver: DataFrame, new_rows: DataFrame, spec: Aggregate, start: int, prunable: bool) -> DataFrame:
    """Recompute for aggregates over one chosen row per entity (deduplicated).

    A new copy of an entity can move its chosen row to another group, from and to months in
    which the entity has rows.  All groups of those months are recomputed, from all rows of
    every entity that has a row there; which of the groups really change needn't be known, so
    that rows are chosen only once.  The first refresh, and one of groups that aren't bound to
    months, computes all groups.
    """
    if start == 0 or not prunable:
        return full_recompute(silver, spec)
    key = spec.entity_key
    new_ids = new_rows.where(F.col(key).isNotNull()).select(key).distinct()
    rows_of_new = silver.select(key, PERIOD).join(new_ids, key, "left_semi")
    periods = _touched_periods(rows_of_new.select(PERIOD).unionByName(new_rows.select(PERIOD)))
    scope = _prune(silver, periods)
    candidate_ids = scope.where(F.col(key).isNotNull()).select(key).distinct()
    # Rows without a key stay apart, so that the others are grouped where the join has put them.
    candidates = [silver.join(candidate_ids, key, "left_semi"), scope.where(F.col(key).isNull())]
    chosen = reduce(DataFrame.unionByName, [spec.rows(spec.entity_rows(rows)) for rows in candidates])
    return spec.aggregate(_prune(chosen.withColumn(PERIOD, F.col("year") * 100 + F.col("month")), periods))
