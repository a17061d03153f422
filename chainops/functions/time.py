"""UTC calendar buckets and literal bounds.

Buckets are computed from the absolute instant (epoch microseconds), so a
report's days do not move with ``spark.sql.session.timeZone``.  Bounds are
passed as timezone-aware literals, so comparisons against timestamp columns
stay plain and are pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month")
MICROS_PER_DAY = 86_400_000_000


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0,
        micro: int = 0) -> dt.datetime:
    """A timezone-aware UTC instant."""
    return dt.datetime(year, month, day, hour, minute, second, micro, tzinfo=dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """Timestamp literal for an aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
                                         / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_of_date(day: Column, period: str) -> Column:
    """First day of the day, Monday-start week or month holding ``day``."""
    if period == "day":
        return day
    if period == "week":
        return F.trunc(day, "week")
    if period == "month":
        return F.trunc(day, "month")
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def bucket_of(ts: Column | str, period: str) -> Column:
    """UTC bucket (as a date) of a timestamp."""
    return bucket_of_date(utc_date(ts), period)


def truncate_date(day: dt.date, period: str) -> dt.date:
    """Python twin of :func:`bucket_of_date` for literal bounds."""
    if period == "day":
        return day
    if period == "week":
        return day - dt.timedelta(days=day.weekday())
    if period == "month":
        return day.replace(day=1)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def step_interval(period: str) -> Column:
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAY"),
        "month": F.expr("INTERVAL 1 MONTH"),
    }[period]


def bucket_sequence(first: dt.date, last: dt.date, period: str) -> Column:
    """Array of every bucket start from ``first``'s bucket to ``last``'s bucket.

    Empty when the first bucket is after the last (``sequence`` would throw).
    """
    a, b = truncate_date(first, period), truncate_date(last, period)
    if a > b:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(a), F.lit(b), step_interval(period))


def calendar(spark: SparkSession, first: dt.date, last: dt.date, period: str) -> DataFrame:
    """One row per bucket start, as column ``bucket``; bounded by the range, not the data."""
    return spark.range(1).select(F.explode(bucket_sequence(first, last, period)).alias("bucket"))
