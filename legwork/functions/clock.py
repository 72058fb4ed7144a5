"""Arithmetic on wall-clock times (``timestamp_ntz``), independent of the session time zone.

``timestampdiff`` and casts to ``timestamp`` convert through the session time zone, which shifts
values that fall in a daylight-saving gap. Subtracting two values directly avoids this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    try_reflect,
    when,
)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes to add to a timestamp."""
    return expr(f"INTERVAL '{count:d}' MINUTE")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in minutes, truncated toward zero."""
    return call_function("div", end - start, minutes(1))


def clock_micros(reading: Column) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00, ignoring time zones."""
    elapsed = reading - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def to_utc_instant(reading: Column) -> Column:
    """Convert a wall-clock time to a ``timestamp``, interpreting it as UTC."""
    return timestamp_micros(clock_micros(reading))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def valid_timezone_or_null(timezone: Column) -> Column:
    """Return the time zone ID if it is valid, otherwise null."""
    return when(
        timezone.isNotNull(), try_reflect(lit("java.time.ZoneId"), lit("of"), timezone)
    )
