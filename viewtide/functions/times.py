"""UTC date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

from viewtide.functions.numbers import floor_div, floor_to_multiple

# Durations in microseconds, the unit of Spark timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(ts), MICROS_PER_DAY).cast("int"))


def epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_div(unix_micros(ts), MICROS_PER_HOUR)


def truncate_timestamp(ts: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its ``interval_micros``-long interval."""
    return timestamp_micros(floor_to_multiple(unix_micros(ts), interval_micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``2026-01-31 09:05:07.000250+00:00``, omitting a zero fraction."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    formatted = date_format(utc_ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return concat(regexp_replace(formatted, r"\.0{6}$", ""), lit("+00:00"))


def date_partition_filter(column: str, days: Iterable[date]) -> Column:
    """Build a ``column IN days`` predicate that supports partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)
