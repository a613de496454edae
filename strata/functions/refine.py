"""Schema-driven silver rules.

The rules look at column names and types, not at a fixed entity, so one
refine step suits every landed entity:

* columns named ``*_at`` or ``*_time`` holding integer, bigint or double epoch
  seconds become TIMESTAMP;
* string columns named ``check_in`` or ``check_out`` become DATE by the silver
  date rule;
* ``is_invalid`` is true when any column named ``*_id`` is NULL (false when
  there is no such column), never NULL;
* ``_silver_processed_at`` stamps the processing time.

All are applied in one projection so Catalyst sees a single ``Project``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from strata.functions.temporal import epoch_seconds_to_timestamp, parse_date_text

INSTANT_SUFFIXES = ("_at", "_time")
EPOCH_TYPES = (LongType, DoubleType, IntegerType)
DATE_TEXT_COLUMNS = ("check_in", "check_out")
ID_SUFFIX = "_id"
INVALID_FLAG = "is_invalid"
PROCESSED_AT = "_silver_processed_at"


def id_columns(columns: Iterable[str]) -> list[str]:
    """Columns whose name ends in ``_id`` (case-sensitive)."""
    return [c for c in columns if c.endswith(ID_SUFFIX)]


def missing_id_flag(columns: Iterable[str]) -> Column:
    """True when any ``*_id`` column is NULL; false without such columns."""
    flag = F.lit(False)
    for name in id_columns(columns):
        flag = flag | F.col(name).isNull()
    return flag


def missing_id_reason(columns: Iterable[str]) -> Column:
    """Comma-joined names of the NULL id columns, in the given order."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return F.concat_ws(",", *parts)


def typed_columns(df: DataFrame, strict_dates: bool = False) -> dict[str, Column]:
    """Replacement expressions for the instant and date columns of ``df``."""
    out: dict[str, Column] = {}
    for field in df.schema.fields:
        name = field.name
        if name.endswith(INSTANT_SUFFIXES) and isinstance(field.dataType, EPOCH_TYPES):
            out[name] = epoch_seconds_to_timestamp(F.col(name))
        elif name in DATE_TEXT_COLUMNS and isinstance(field.dataType, StringType):
            out[name] = parse_date_text(F.col(name), strict=strict_dates)
    return out


def convert_types(df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Epoch instants to TIMESTAMP and date text to DATE, other columns as-is."""
    replacements = typed_columns(df, strict_dates)
    return df.withColumns(replacements) if replacements else df


def flag_missing_ids(df: DataFrame) -> DataFrame:
    return df.withColumn(INVALID_FLAG, missing_id_flag(df.columns))


def refine(df: DataFrame, strict_dates: bool = False, processed_at: Column | None = None) -> DataFrame:
    """All silver rules: typed columns, the missing-id flag and the audit time.

    ``processed_at`` replaces the clock (for reproducible output).
    """
    replacements = typed_columns(df, strict_dates)
    replacements[INVALID_FLAG] = missing_id_flag(df.columns)
    replacements[PROCESSED_AT] = processed_at if processed_at is not None else F.current_timestamp()
    return df.withColumns(replacements)
