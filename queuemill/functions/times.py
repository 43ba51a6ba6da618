"""Timestamp parsing, formatting and UTC date helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO 8601 with seconds and a time zone. Spark's cast validates ranges but accepts many more formats.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, truncating to microseconds. Return null if it is invalid."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def seventh_fraction_digit(text: Column | str) -> Column:
    """Return the 100 ns digit that :func:`parse_timestamp` truncates from a valid timestamp."""
    return coalesce(regexp_extract(text, r"\.\d{6}(\d)", 1).try_cast("int"), lit(0))


def format_timestamp(timestamp: Column | str) -> Column:
    """An instant as envelopes spell it, such as ``2025-03-04T05:06:07.1234560Z``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", period_number(timestamp, SECOND), epoch).cast(
        "string"
    )
    fraction = lpad(pmod(unix_micros(timestamp), SECOND).cast("string"), 6, "0")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("."), fraction, lit("0Z"))


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor a timestamp to the start of its period of ``period_micros`` microseconds."""
    return timestamp_micros(_floored_micros(timestamp, period_micros))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return call_function(
        "div", _floored_micros(timestamp, period_micros), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR), 24)


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(date).cast("long") * DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def _floored_micros(timestamp: Column | str, period_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, period_micros)
