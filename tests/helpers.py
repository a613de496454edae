"""Comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = ["bookings", "booking_updates", "payments", "reviews", "users", "hosts", "listings", "destinations"]


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with instants as epoch microseconds and dates as epoch days, so
    values beyond year 9999 compare too."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(source_dir: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    rel = con.sql(sql)
    cols = []
    for name, dtype in zip(rel.columns, rel.types):
        text = str(dtype)
        if text.startswith("TIMESTAMP"):
            cols.append(f'epoch_us("{name}")')
        elif text == "DATE":
            cols.append(f"date_diff('day', DATE '1970-01-01', \"{name}\")")
        else:
            cols.append(f'"{name}"')
    rows = [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()]
    return rows, list(rel.columns)


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 2) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in row))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Same columns, same row count, and pairwise equal rows after sorting
    (doubles within a relative 1e-9, as addition order may differ)."""
    expected, columns = duck_rows(source_dir, sql)
    assert df.columns == columns
    got = sorted(spark_rows(df), key=_sort_key)
    want = sorted(expected, key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
