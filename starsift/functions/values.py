"""Parsing of untrusted values into numbers and timestamps. Invalid values become null."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept '12d', 'NaN' and 'Infinity', so validate strings with a regex before casting.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_TIME_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?\z"
)

# Limit dates to the full years that fit in a nanosecond timestamp, so that every consumer can load the tables.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_MICROS_PER_DAY = 86_400_000_000


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) < float("inf"), number)


def _extract_full_match(text: Column, pattern: str) -> Column:
    return F.regexp_extract(
        text, rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z", 1
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace."""
    return finite_or_null(
        _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, ignoring surrounding whitespace."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_price(shown: Column | str) -> Column:
    """Parse a formatted price: '$1,299.00' becomes 1299, while dashes and 'from 12.99' become null."""
    return parse_decimal(F.translate(shown, "$,", ""))


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the supported year range."""
    start, end = (
        int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())
        for year in (FIRST_YEAR, LAST_YEAR + 1)
    )
    return F.timestamp_millis(
        F.when(millis.between(start * 1000, end * 1000 - 1), millis)
    )


def parse_time(text: Column) -> Column:
    """Parse a valid date and optional time as a UTC timestamp, regardless of the session time zone."""
    date_part = F.regexp_extract(text, _DATE_TIME_PATTERN, 1)
    time_part = F.rpad(F.regexp_extract(text, _DATE_TIME_PATTERN, 2), 8, "00:00:00")
    ts = F.when(
        date_part != "", F.concat(date_part, F.lit("T"), time_part, F.lit("Z"))
    ).try_cast("timestamp")
    return millis_to_timestamp(F.unix_millis(ts))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(ts)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.rint(midnight_micros / _MICROS_PER_DAY).cast("int"))
