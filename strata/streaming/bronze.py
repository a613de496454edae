"""Landed files to the bronze table.

One Structured Streaming query per run: the file source picks up only files
its checkpoint has not seen, each row gets the path and modification time of
its file and the run time, and Spark's Parquet file sink appends the rows
exactly once.  The trigger drains what has landed and stops, so a job
scheduler can run it like a batch step; a rerun with nothing new adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampType

from strata.session import prepare
from strata.sources.paths import path_exists
from strata.sources.schema_store import RESCUED, infer_and_store, inferred_path, stored_schema, untyped_columns
from strata.sources.tables import read_table
from strata.streaming.corrections import apply_takebacks, corrections

LINEAGE = StructType(
    [
        StructField("file_path", StringType(), True),
        StructField("file_modification_time", TimestampType(), True),
        StructField("ingested_at", TimestampType(), True),
    ]
)
# The file source forgets files older than this relative to the newest one it
# has seen; landing folders are immutable, so keep every file eligible.
MAX_FILE_AGE = "36500d"


def bronze_schema(landed: StructType) -> StructType:
    return StructType(list(landed.fields) + list(LINEAGE.fields))


def with_lineage(df: DataFrame, ingested_at=None) -> DataFrame:
    """All columns plus the source file's path and time and the ingest time."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    fmt: str = "json",
    strict: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over the files landed under ``landing_dir``.

    JSON and CSV are read with ``FAILFAST`` so a malformed line stops the run
    instead of becoming NULLs; ``strict=False`` reads permissively.
    """
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if fmt in ("json", "csv"):
        reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def _misfit(value: Column, landed: Column, kind: DataType) -> Column:
    """Whether a landed value, or a field in it, was lost because it doesn't fit its type."""
    lost = F.coalesce(landed.isNotNull() & ~F.is_variant_null(landed) & value.isNull(), F.lit(False))
    for field in kind.fields if isinstance(kind, StructType) else []:
        lost = lost | _misfit(value[field.name], F.try_variant_get(landed, f"$['{field.name}']", "variant"), field.dataType)
    return lost


def rescue_misfits(lines: DataFrame, schema: StructType) -> DataFrame:
    """JSON lines (column ``value``) as rows of ``schema``, one for each line that isn't blank.

    A value that doesn't fit its column's type is NULL there and is kept in ``RESCUED``, a JSON
    object of column names and landed values; a nested value is kept whole if a field of it
    doesn't fit.  A line that is no JSON object is kept there as ``_corrupt_record``.
    """
    columns = StructType([f for f in schema.fields if f.name != RESCUED])
    # The parser notes each line with something that doesn't fit; only those are looked at value by value.
    noted = StructType([*columns.fields, StructField(RESCUED, StringType(), True)])
    parsed = lines.where("trim(value) != ''").select(
        "*", F.from_json("value", noted, {"columnNameOfCorruptRecord": RESCUED}).alias("fits")
    )
    odd = F.col("fits").isNull() | F.col("fits")[RESCUED].isNotNull()
    parsed = parsed.withColumn("landed", F.when(odd, F.from_json("value", "map<string, variant>")))
    names = [F.when(_misfit(F.col("fits")[f.name], F.col("landed")[f.name], f.dataType), f.name) for f in columns.fields]
    # Inside transform the names are computed once for a line, not for each of its values.
    kept = F.transform(F.array(F.array_compact(F.array(*names))), lambda lost: F.map_filter("landed", lambda name, _: F.array_contains(lost, name)))[0]
    corrupt = F.to_json(F.create_map(F.lit("_corrupt_record"), F.col("value")))
    rescued = F.when(odd, F.when(F.col("landed").isNull(), corrupt).when(F.size(kept) > 0, F.to_json(kept)))
    return parsed.select(*[rescued.alias(n) if n == RESCUED else F.col("fits")[n].alias(n) for n in schema.fieldNames()], *LINEAGE.fieldNames())


def ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema_store_dir: str,
    fmt: str = "json",
    strict: bool = True,
    max_files_per_trigger: int | None = None,
    rescue: bool = False,
) -> StructType:
    """Append newly landed files to bronze, then stop.  Returns bronze's schema.

    With ``rescue`` (JSON only), values that don't fit their column are kept beside their
    row instead of stopping the run; see :func:`rescue_misfits`.

    The landing schema is inferred from batch folders not seen before and
    widened in the store, so a column first landed later is added to bronze;
    older files read NULL in it.
    """
    prepare(spark)
    landed = infer_and_store(spark, landing_dir, schema_store_dir, fmt, rescue)
    # A folder that lands from now on waits for the next run, which infers it first.
    path = inferred_path(spark, landing_dir, schema_store_dir)
    if rescue:
        lines = landing_stream(spark, path, StructType().add("value", "string"), "text", max_files_per_trigger=max_files_per_trigger)
        stream = rescue_misfits(with_lineage(lines), landed)
    else:
        stream = with_lineage(landing_stream(spark, path, landed, fmt, strict, max_files_per_trigger))
    stream = stream.drop(*untyped_columns(landed))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(bronze_dir)
    )
    query.awaitTermination()
    return bronze_schema(landed)


def read_bronze(spark: SparkSession, bronze_dir: str, schema_store_dir: str, corrections_dir: str | None = None) -> DataFrame:
    """Bronze rows read with the widened schema (new columns NULL on old rows).

    Rows that corrections in ``corrections_dir`` took back are left out."""
    landed = stored_schema(spark, schema_store_dir)
    if landed is None:
        raise FileNotFoundError(f"no stored schema in {schema_store_dir}")
    schema = bronze_schema(landed)
    if not path_exists(spark, bronze_dir):
        return spark.createDataFrame([], schema)
    taken_back = corrections(spark, corrections_dir) if corrections_dir else []
    return apply_takebacks(read_table(spark, bronze_dir, schema), taken_back)
