"""Column rules for instants and dates.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip_whitespace

# Date text accepted by the silver date rule: year-month-day with one or two
# digit month and day, optionally followed by a time part after 'T' or a space,
# with white space around.
DATE_TEXT_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2})([T ].*)?\s*$"


def epoch_seconds_to_timestamp(c: Column) -> Column:
    """Epoch seconds (integer or fractional) as a TIMESTAMP.

    Fractions are truncated toward zero (-1.5 gives 1969-12-31 23:59:59).  No
    unit detection: a value in milliseconds lands tens of millennia ahead.
    """
    return F.timestamp_seconds(c.cast("long"))


def epoch_millis_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP, truncated to whole seconds."""
    return F.timestamp_seconds((c / 1000).cast("long"))


def parse_date_text(c: Column, strict: bool = False) -> Column:
    """The silver date rule: text to DATE, NULL when it is not a real date.

    White space is trimmed; ``yyyy-[m]m-[d]d`` optionally followed by a time
    part after 'T' or a space gives that date when it exists on the calendar
    ('2024-02-30' does not).  Anything else gives NULL, or raises when
    ``strict`` is set and the text was not NULL.
    """
    parsed = F.regexp_extract(c, DATE_TEXT_PATTERN, 1).try_cast("date")
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable date text: "), c)).cast("date"),
    ).otherwise(parsed)


def parse_iso_instant(c: Column) -> Column:
    """ISO-8601 text to an instant; NULL when it cannot be read.

    With an offset (``Z`` or ``+hh:mm``) the instant is the clock time minus the
    offset; without one the text is read in the session time zone (UTC).
    """
    return strip_whitespace(c).try_cast("timestamp")


def as_timestamp(c: Column, data_type: str) -> Column:
    """An instant column of any landed encoding as a TIMESTAMP.

    Numbers are epoch seconds, text is ISO-8601, dates and timestamps pass.
    """
    if data_type in ("bigint", "int", "double", "float", "smallint", "tinyint"):
        return epoch_seconds_to_timestamp(c)
    if data_type == "string":
        return parse_iso_instant(c)
    return c.cast("timestamp")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


def period_of(ts: Column) -> Column:
    """Calendar month as an INT ``yyyymm``, the partition value of silver."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_start(year: Column, month: Column) -> Column:
    """First day of a calendar month as a DATE."""
    return F.make_date(year, month, F.lit(1))
