"""Declared table schemas, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def schema(*fields: tuple[str, DataType]) -> StructType:
    """A nullable StructType from (name, type) pairs."""
    return StructType([StructField(name, data_type, True) for name, data_type in fields])
