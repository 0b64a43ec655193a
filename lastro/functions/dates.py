"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_date_sql(column: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def utc_date(column: str) -> Column:
    return F.expr(utc_date_sql(column))


def utc_month(column: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(column), "month")


def utc_hour(column: str) -> Column:
    return F.pmod(time_bucket(column, timedelta(hours=1)), F.lit(24)).cast("int")


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of the given UTC day."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def timestamp_from_micros(epoch_micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Interval arithmetic would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / micros(timedelta(hours=1))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from the ``start`` date to the ``end`` date."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the month start dates from ``start`` through ``end``, or null if ``end`` is in an earlier month."""
    months = calendar_months_between(start, end)
    return F.when(
        months >= 0,
        F.transform(
            F.sequence(F.lit(0), months), lambda offset: F.add_months(start, offset)
        ),
    )
