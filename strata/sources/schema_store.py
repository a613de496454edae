"""Inferred landing schemas, kept between runs and only ever widened.

The store is a small append-only Parquet table beside the bronze checkpoint
(never inside the landing area).  Each row has the landing batch folders that one
run inferred, with the state of their files, and the merged schema.  A run infers
only folders that are new or have changed since, then appends new top-level
columns at the end; columns keep the type of their first values, so a later value that
does not fit is malformed input.  Malformed lines stop the run before anything is stored.

Text formats say nothing of a column that is NULL in every row landed so far.  It is
stored as STRING and marked ``UNTYPED``; its first values give it its type.  Tables
leave such columns out of their files, so that no file holds them with another type.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from strata.sources.paths import folder_state, has_visible_files, path_exists, subdirectories

UNTYPED = "untyped"
FIRST_ROWS = 1_000
# Landed values that don't fit the type of their column, as a JSON object.
RESCUED = "_rescued_data"

_LOG_SCHEMA = StructType(
    [
        StructField("version", IntegerType(), False),
        StructField("batches", ArrayType(StringType()), False),
        StructField("schema_json", StringType(), False),
    ]
)


def _reader(spark: SparkSession, fmt: str, rescue: bool = False):
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if fmt == "json":
        reader = reader.option("mode", "DROPMALFORMED" if rescue else "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader


def _first_record_order(spark: SparkSession, paths: list[str]) -> list[str]:
    """Key order of the first JSON record, to keep landed column order."""
    row = spark.read.option("recursiveFileLookup", "true").text(paths).limit(1).collect()
    if not row:
        return []
    try:
        return list(json.loads(row[0][0], object_pairs_hook=lambda kv: dict(kv)).keys())
    except ValueError:
        return []


def _ordered(schema: StructType, order: list[str]) -> StructType:
    rank = {name: i for i, name in enumerate(order)}
    fields = sorted(schema.fields, key=lambda f: (rank.get(f.name, len(rank)), f.name))
    return StructType(fields)


def untyped_columns(schema: StructType) -> list[str]:
    """Columns that have had no value so far."""
    return [f.name for f in schema.fields if (f.metadata or {}).get(UNTYPED)]


def _without_values(rows: DataFrame, columns: list[str]) -> list[str]:
    """Those ``columns`` that are NULL in every row.  Most show a value in the first rows, which
    saves reading all."""
    for some in (rows.limit(FIRST_ROWS), rows):
        if columns:
            found = some.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(columns)]).first()
            columns = [c for c, n in zip(columns, found) if n == 0]
    return columns


def _mark_untyped(schema: StructType, columns: list[str]) -> StructType:
    return StructType([StructField(f.name, f.dataType, True, {UNTYPED: True}) if f.name in columns else f for f in schema.fields])


def widen(known: StructType | None, incoming: StructType) -> StructType:
    """``known`` plus the top-level fields of ``incoming`` it lacks, at the end.

    Fields of ``known`` without a type so far take that of ``incoming``."""
    if known is None:
        return incoming
    names, new = set(known.fieldNames()), {f.name: f for f in incoming.fields}
    waiting = untyped_columns(known)
    kept = [new.get(f.name, f) if f.name in waiting else f for f in known.fields]
    return StructType(kept + [f for f in incoming.fields if f.name not in names])


def read_store(spark: SparkSession, store_dir: str) -> tuple[StructType | None, list[str], int]:
    """(newest schema, batch folders covered as ``name#state``, newest version)."""
    if not path_exists(spark, store_dir):
        return None, [], -1
    rows = spark.read.schema(_LOG_SCHEMA).parquet(store_dir).orderBy("version").collect()
    if not rows:
        return None, [], -1
    last = rows[-1]
    return StructType.fromJson(json.loads(last["schema_json"])), [b for row in rows for b in row["batches"]], last["version"]


def stored_schema(spark: SparkSession, store_dir: str) -> StructType | None:
    return read_store(spark, store_dir)[0]


def inferred_path(spark: SparkSession, entity_dir: str, store_dir: str) -> str:
    """A path that matches the batch folders whose schema is stored, and no folder landed since."""
    names = sorted({state.rsplit("#", 1)[0] for state in read_store(spark, store_dir)[1]})
    if "." in names or not all(re.fullmatch(r"[\w=.-]+", name) for name in names):
        return entity_dir
    return f"{entity_dir}/{{{','.join(names)}}}"


def landed_units(spark: SparkSession, entity_dir: str) -> list[str]:
    """Batch folders of an entity; '.' when files sit directly in it."""
    units = subdirectories(spark, entity_dir)
    if has_visible_files(spark, entity_dir):
        units = ["."] + units
    return units


def infer_and_store(spark: SparkSession, entity_dir: str, store_dir: str, fmt: str = "json", rescue: bool = False) -> StructType:
    """Infer the schema of unseen batch folders, widen the stored one, keep it.

    Returns the schema bronze reads the landing files with.  With ``rescue``, malformed lines
    don't stop the run, and the schema has the column ``RESCUED``.
    """
    known, covered, version = read_store(spark, store_dir)
    units = landed_units(spark, entity_dir)
    place = {u: entity_dir if u == "." else f"{entity_dir}/{u}" for u in units}
    states = {u: f"{u}#{folder_state(spark, place[u])}" for u in units}
    new_units = [u for u in units if states[u] not in covered]
    if not new_units and not (rescue and known and RESCUED not in known.fieldNames()):
        if known is None:
            raise FileNotFoundError(f"nothing landed under {entity_dir}")
        return known
    paths = [f"{place[u]}/*" if u == "." else place[u] for u in new_units or units]
    rows = _reader(spark, fmt, rescue).load(paths)
    inferred = rows.schema
    if fmt in ("json", "csv"):
        typed = set() if known is None else set(known.fieldNames()) - set(untyped_columns(known))
        texts = [f.name for f in inferred.fields if isinstance(f.dataType, StringType) and f.name not in typed]
        inferred = _mark_untyped(inferred, _without_values(rows, texts))
    if fmt == "json":
        inferred = _ordered(inferred, _first_record_order(spark, paths))
    merged = widen(known, inferred)
    if rescue:
        merged = widen(merged, StructType([StructField(RESCUED, StringType(), True)]))
    row = [(version + 1, sorted(states[u] for u in new_units), merged.json())]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(store_dir)
    return merged


def type_name(data_type) -> str:
    """SQL type name in upper case; struct field names keep their case."""
    if isinstance(data_type, StructType):
        inner = ", ".join(f"{f.name}: {type_name(f.dataType)}" for f in data_type.fields)
        return f"STRUCT<{inner}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_name(data_type.elementType)}>"
    return data_type.simpleString().upper()


def schema_rows(schema: StructType) -> list[tuple[str, str]]:
    """(column_name, data type name) pairs in column order."""
    return [(f.name, type_name(f.dataType)) for f in schema.fields]


__all__ = [
    "RESCUED",
    "infer_and_store",
    "inferred_path",
    "landed_units",
    "read_store",
    "schema_rows",
    "stored_schema",
    "type_name",
    "untyped_columns",
    "widen",
]
