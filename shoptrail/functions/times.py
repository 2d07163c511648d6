"""Dates and durations. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    octet_length,
    substring,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of event timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_shard_date(name: Column | str) -> Column:
    """The date that a `yyyyMMdd` shard name stands for, or null if it is not one."""
    # A cast is several times faster than parsing by pattern, but would overlook text after the day.
    ends_in_digit = (octet_length(name) == 8) & substring(name, 8, 1).between("0", "9")
    year = substring(name, 1, 4)
    month = substring(name, 5, 2)
    day = substring(name, 7, 2)
    return when(ends_in_digit, concat_ws("-", year, month, day).try_cast("date"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(floor(unix_micros(instant) / DAY))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier)
