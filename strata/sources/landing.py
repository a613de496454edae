"""Export tables into a landing area, one folder per entity and landing batch.

Layout: ``<root>/<entity>/batch_NN/`` holding JSON-lines (or Parquet) part
files.  A rewrite replaces the batch folder.  NULLs are written as explicit
JSON nulls so a column that is NULL throughout a batch still reads back.
JSON files are compressed with gzip, which every reader undoes by itself.

Batches that have no folder yet are written together, in one pass over the table:
into a hidden folder first, from which each batch moves to its place as a whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from strata.session import prepare_writes
from strata.sources.paths import add_folders, path_exists

BATCH_COLUMN = "landing_batch"
_BATCH = "landing_folder"
ROWS_PER_FILE = 500_000


def batch_folder(batch: int | str) -> str:
    return f"batch_{int(batch):02d}"


def _save(writer: DataFrameWriter, path: str, fmt: str) -> None:
    # Rows stay in the tasks that read them, so a folder gets one file per split of the
    # source.  JSON files can't be split by readers, so long ones are cut.
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    if fmt == "json":
        writer.options(ignoreNullFields="false", compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}).json(path)
    else:
        writer.format(fmt).save(path)


def _write_together(spark: SparkSession, df: DataFrame, entity_dir: str, fmt: str, batch_column: str, batches: list[int]) -> set[str]:
    """Write ``batches``, none of which has a folder, reading ``df`` once; returns the folders made.

    Batches without rows get none."""
    rows = df.where(F.col(batch_column).isin(batches)).withColumn(_BATCH, F.col(batch_column).cast("long"))
    return add_folders(spark, entity_dir, _BATCH, batch_folder, lambda path: _save(rows.write.partitionBy(_BATCH), path, fmt))


def land_entity(
    spark: SparkSession,
    df: DataFrame,
    entity_dir: str,
    fmt: str = "json",
    batch_column: str = BATCH_COLUMN,
    batches: list[int] | None = None,
    parallelism: int = 4,
) -> list[int]:
    """Write ``df`` under ``entity_dir`` split by ``batch_column``.

    Rows without the batch column go to ``batch_00``.  ``batches`` limits the
    export to those landing batches (all when None).  Returns the batches
    written.  Folders that exist are replaced by concurrent Spark jobs.
    """
    prepare_writes(spark)
    if batch_column not in df.columns:
        _save(df.write.mode("overwrite"), f"{entity_dir}/{batch_folder(0)}", fmt)
        return [0]
    if batches is None:
        # One number per landing drop, to plan one write per batch folder.
        found = [r[0] for r in df.select(batch_column).distinct().collect()]
        if any(b is None for b in found):
            raise ValueError(f"{batch_column} is NULL on some rows of {entity_dir}")
        batches = sorted(found)

    new = [b for b in batches if not path_exists(spark, f"{entity_dir}/{batch_folder(b)}")]
    made = _write_together(spark, df, entity_dir, fmt, batch_column, new) if len(new) > 1 else set()

    def write_one(batch: int) -> int:
        if batch_folder(batch) not in made:
            rows = df.where(F.col(batch_column) == F.lit(batch))
            _save(rows.write.mode("overwrite"), f"{entity_dir}/{batch_folder(batch)}", fmt)
        return batch

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(write_one, batches))


def landing_summary(entity: str, df: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Rows per (entity, landing batch) as written by :func:`land_entity`."""
    batch = F.col(batch_column).cast("int") if batch_column in df.columns else F.lit(0)
    return (
        df.groupBy(batch.alias("landing_batch"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(entity).alias("entity"), "landing_batch", "row_count")
    )


def land_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    landing_root: str,
    fmt: str = "json",
    batch_column: str = BATCH_COLUMN,
) -> DataFrame:
    """Land every table of ``tables`` and return rows per (entity, batch)."""
    summary = None
    for entity, df in tables.items():
        land_entity(spark, df, f"{landing_root}/{entity}", fmt=fmt, batch_column=batch_column)
        part = landing_summary(entity, df, batch_column)
        summary = part if summary is None else summary.unionByName(part)
    return summary
