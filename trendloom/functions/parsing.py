"""Parsers for raw string fields. Malformed values return null and never raise.

Results are independent of the session time zone, ANSI mode, parser policy and current date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = "47"

_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR_DAY_MONTH_PATTERN = r"(\d\d)\.(\d\d?)\.(\d\d?)(?!\d)"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal as a double. The regex rejects values a plain cast would accept, like `NaN` or `12d`."""
    return F.when(_is_full_match(text, _NUMBER_PATTERN), text).try_cast("double")


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; signs, fractions and other text return null."""
    return F.when(_is_full_match(text, r"\d++"), text).try_cast("bigint")


def parse_day(text: Column) -> Column:
    """Parse a date in year.DAY.month format, like `23.14.11`. Trailing text is ignored."""
    century = F.when(F.ltrim(text) < CENTURY_PIVOT, "20").otherwise("19")
    # The `.+` alternative consumes any other input and leaves the groups empty, so the cast returns null.
    reordered = F.regexp_replace(
        text, rf"(?s)\A *{_YEAR_DAY_MONTH_PATTERN}.*|.+", "$1-$3-$2"
    )
    return F.concat(century, reordered).try_cast("date")


def parse_upload_time(text: Column) -> Column:
    """Parse an ISO date with optional time and time zone as a timestamp. The time zone defaults to UTC."""
    with_zone = (
        F.when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            F.trim(text),
        )
        .when(
            _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(F.trim(text), F.lit("Z")),
        )
        .when(
            _is_full_match(text, _DATE_PATTERN),
            F.concat(F.trim(text), F.lit("T00:00:00Z")),
        )
    )
    return with_zone.try_cast("timestamp_ltz")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
