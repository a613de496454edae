"""Column rules for text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, newlines and tabs included.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_whitespace(c: Column) -> Column:
    """Remove white space (spaces, tabs, newlines) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lower_key(c: Column) -> Column:
    """Trimmed and lower-cased; NULL stays NULL, empty stays empty."""
    return F.lower(strip_whitespace(c))


def upper_key(c: Column) -> Column:
    """Trimmed and upper-cased; NULL stays NULL, empty stays empty."""
    return F.upper(strip_whitespace(c))


def empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalize_email(c: Column) -> Column:
    """Trimmed, lower-cased mailbox; empty becomes NULL."""
    return empty_as_null(lower_key(c))


def normalize_country(c: Column) -> Column:
    """Trimmed, upper-cased country code; empty becomes NULL."""
    return empty_as_null(upper_key(c))
