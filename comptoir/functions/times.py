"""Parsers and helpers for dates and timestamps.

Timestamps are ``timestamp_ntz`` throughout: sources record local wall-clock time, and no result may
depend on the session time zone. Invalid dates parse to null.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    datediff,
    extract,
    lit,
    substring,
    trunc,
    when,
)

from comptoir.functions.numbers import cast_if_matches
from comptoir.functions.text import as_column, full_match

# JSON writer options that keep microseconds, which the default formats truncate.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Eight digits that begin with a year from 2020 to 2035 and a month.
_YEAR_FIRST_PATTERN = "20(?:2[0-9]|3[0-5])(?:0[1-9]|1[0-2])[0-9]{2}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format."""
    return cast_if_matches(text, _ISO_DATE_PATTERN, "date")


def parse_iso_timestamp(text: Column | str, *, fraction: bool = False) -> Column:
    """Parse a timestamp in strict YYYY-MM-DDTHH:MM:SS format; ``fraction`` allows fractional seconds."""
    return cast_if_matches(
        text,
        _ISO_TIMESTAMP_PATTERN + (r"(?:\.[0-9]+)?" if fraction else ""),
        "timestamp_ntz",
    )


def parse_french_date(text: Column | str) -> Column:
    """Parse a date in strict DD/MM/YYYY format."""
    return when(
        full_match(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"),
        _parse_date_by_position(text, year=7, month=4, day=1),
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse an eight-digit date as YYYYMMDD if it begins with a plausible year and month, else as DDMMYYYY."""
    year_first = when(
        full_match(text, _YEAR_FIRST_PATTERN),
        _parse_date_by_position(text, year=1, month=5, day=7),
    )
    return year_first.when(
        full_match(text, "[0-9]{4}(?!0000)[0-9]{4}"),
        _parse_date_by_position(text, year=5, month=3, day=1),
    )


def is_day_first(text: Column | str) -> Column:
    """Check whether :func:`parse_compact_date` parses the string as DDMMYYYY; null unless it is eight digits."""
    return when(full_match(text, _YEAR_FIRST_PATTERN), False).when(
        full_match(text, "[0-9]{8}"), True
    )


def as_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheap grouping key that can be formatted after aggregation."""
    return trunc(as_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return date_format(as_date(timestamp), "yyyy-MM")


def abs_days_between(first: Column | str, second: Column | str) -> Column:
    return F.abs(datediff(first, second))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour days from start to end, truncated toward zero."""
    return extract(lit("DAY"), as_column(end) - as_column(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded number of hours from start to end."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / 3600


def _parse_date_by_position(
    text: Column | str, *, year: int, month: int, day: int
) -> Column:
    parts = substring(text, year, 4), substring(text, month, 2), substring(text, day, 2)
    return concat_ws("-", *parts).try_cast("date")
