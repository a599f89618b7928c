"""Literal and calendar helpers that stay independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall clock, no zone)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.lit(text).cast("date")


def partition_values(time: Column | str = "time") -> list[Column]:
    """SMALLINT year, month and day of an event time, named as partition columns."""
    t = F.col(time) if isinstance(time, str) else time
    return [
        F.year(t).cast("smallint").alias("year"),
        F.month(t).cast("smallint").alias("month"),
        F.dayofmonth(t).cast("smallint").alias("day"),
    ]


def partition_matches_time(time: str = "time") -> Column:
    """True when the stored partition values equal the date of the event time."""
    t = F.col(time)
    return ((F.col("year") == F.year(t)) & (F.col("month") == F.month(t))
            & (F.col("day") == F.dayofmonth(t)))


def partition_before(day: dt.date) -> Column:
    """Partition (year, month, day) strictly before ``day``; prunes partitions."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return ((y < day.year) | ((y == day.year) & (m < day.month))
            | ((y == day.year) & (m == day.month) & (d < day.day)))


def partition_on_or_after(day: dt.date) -> Column:
    return ~partition_before(day)


def epoch_seconds_of_wall_clock(time: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ read as a UTC wall clock."""
    t = F.col(time) if isinstance(time, str) else time
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of a zoned TIMESTAMP, whatever the session zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def month_of(time: Column | str) -> Column:
    """First day of the month of a time, as a DATE."""
    t = F.col(time) if isinstance(time, str) else time
    return F.trunc(F.to_date(t), "month")
