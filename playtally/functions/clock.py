"""Arithmetic on TIMESTAMP_NTZ columns.

`date_trunc`, `timestamp_diff` and `date_format` convert these timestamps through the session time zone, which
shifts them around daylight saving transitions. Interval arithmetic does not, so this module uses it throughout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    pmod,
    regexp_extract,
    to_date,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MAX_UTC_OFFSET_HOURS = 14


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any real one."""
    return expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return call_function(
        "div", try_subtract(end, start), expr("INTERVAL '0.000001' SECOND")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_SECOND), lit(MICROS_PER_SECOND)
    )


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to a non-negative number of microseconds since `min_timestamp`."""
    return micros_between(min_timestamp(), timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`. Return null on overflow."""
    return try_add(timestamp, try_multiply(expr("INTERVAL 1 SECOND"), lit(seconds)))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add `hours`, which may be negative, to `timestamp`."""
    return add_seconds(timestamp, hours * SECONDS_PER_HOUR)


def day_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to midnight."""
    return to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    return add_hours(day_start(timestamp), hour(timestamp))


def second_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the second."""
    return add_seconds(
        day_start(timestamp), seconds_between(day_start(timestamp), timestamp)
    )


def zone_hours(label: Column | str) -> Column:
    """Parse the UTC offset in hours from a label such as `UTC-8`. Return null if malformed or out of range."""
    hours = regexp_extract(label, r"\AUTC([+-][0-9]{1,2})\z", 1).try_cast("int")
    return when(F.abs(hours) <= MAX_UTC_OFFSET_HOURS, hours)
