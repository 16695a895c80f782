"""Date and time expressions that do not depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_sub,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    sequence,
    weekday,
    when,
    year,
)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain `lit` would tie the value to a time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def to_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00 local time."""
    return (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("long")


def clamp_to_start(day: Column, start: Column) -> Column:
    """Clamp `day` to a minimum of `start`. A null day stays null; a null start has no effect."""
    return when(day < start, start).otherwise(day)


def weekday_name(day: Column) -> Column:
    """Return the full English name of the weekday, such as 'Friday'."""
    return date_format(day, "EEEE")


def iso_date(day: Column) -> Column:
    """Format the date as yyyy-MM-dd."""
    return day.cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. `date_trunc` would skip an hour when daylight saving time starts."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), F.day(timestamp), hour(timestamp), zero, zero
    )


def date_range(start: Column | date, end: Column | date) -> Column:
    """Return the dates from `start` (inclusive) to `end` (exclusive), or null if there are none."""
    start, end = lit(start), lit(end)
    return when(start < end, sequence(start, date_sub(end, 1)))
