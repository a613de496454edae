"""Native column expressions: temporal parsing, text cleanup and silver rules."""

from strata.functions.refine import (
    convert_types,
    flag_missing_ids,
    missing_id_flag,
    missing_id_reason,
    refine,
)
from strata.functions.temporal import (
    epoch_millis_to_timestamp,
    epoch_seconds_to_timestamp,
    month_of,
    month_start,
    parse_date_text,
    parse_iso_instant,
    period_of,
    year_of,
)
from strata.functions.text import (
    lower_key,
    normalize_country,
    normalize_email,
    strip_whitespace,
    upper_key,
)

__all__ = [
    "convert_types",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "flag_missing_ids",
    "lower_key",
    "missing_id_flag",
    "missing_id_reason",
    "month_of",
    "month_start",
    "normalize_country",
    "normalize_email",
    "parse_date_text",
    "parse_iso_instant",
    "period_of",
    "refine",
    "strip_whitespace",
    "upper_key",
    "year_of",
]
