"""Path-based Parquet tables: read, create if absent, register by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.paths import path_exists


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Current contents of a Parquet table folder.

    With ``schema`` the files are read with it, so columns added after a file
    was written read as NULL in that file; without it the footer schema is used.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def create_table_like(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> bool:
    """Create an empty table with ``schema`` when ``path`` is absent.

    The same as ``CREATE TABLE IF NOT EXISTS ... AS SELECT ... WHERE 1=0``;
    returns True when it created the table.
    """
    if path_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def create_typed_table(spark: SparkSession, path: str, ddl: str) -> bool:
    """Create an empty table from declared columns (``"year INT, ..."``) if absent."""
    return create_table_like(spark, path, StructType.fromDDL(ddl))


def register(spark: SparkSession, name: str, path: str) -> None:
    """Name a table folder in the session catalog (``schema.table``)."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.', 1)[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
