"""Time column functions.

All arithmetic is in integer microseconds since the epoch, so results do not
depend on the session time zone.  Steps, lookbacks and windows are whole
seconds, as in the query surface this library serves.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY_US = 86_400 * MICROS
# Bucket origin: Monday 2000-01-03 00:00:00 UTC, the origin of time-series
# bucketing in common time-series stores, so weekly buckets start on Mondays.
BUCKET_ORIGIN_US = 946_857_600 * MICROS


def to_micros(t: datetime | str | int) -> int:
    """Epoch microseconds of a timestamp argument.

    Accepts an aware datetime, a naive datetime (taken as UTC), an ISO text
    (taken as UTC when it has no offset) or epoch microseconds.
    """
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def utc_date(us: int) -> date:
    return date(1970, 1, 1) + timedelta(days=us // DAY_US)


def ts_lit(us: int) -> Column:
    """Timestamp literal (constant-folded, so scan filters push down)."""
    return F.timestamp_micros(F.lit(us))


def micros(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c.cast("timestamp"))


def date_of(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(DAY_US)).cast("int"))


def time_bucket(c: Column | str, step_seconds: int, origin_us: int = BUCKET_ORIGIN_US) -> Column:
    """Floor a timestamp to a multiple of ``step_seconds`` counted from the
    bucket origin (2000-01-03 UTC by default)."""
    step_us = int(step_seconds) * MICROS
    us = micros(c)
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin_us), F.lit(step_us)))


def nanos_text_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds (decimal text or integer) to a timestamp, rounded
    half up to whole microseconds."""
    c = F.col(c) if isinstance(c, str) else c
    n = c.cast("string").try_cast("decimal(38,0)")
    us = F.floor((n + F.lit(500)) / F.lit(1000)).try_cast("long")
    return F.timestamp_micros(us)


def time_range_filter(start_us: int | None, end_us: int | None, time_col: str = "time",
                      date_col: str | None = "date") -> Column:
    """Closed range ``start <= time <= end`` plus the matching predicate on the
    date partition column, so both row-group statistics and partition
    directories prune the scan."""
    cond = F.lit(True)
    if start_us is not None:
        cond = cond & (F.col(time_col) >= ts_lit(start_us))
        if date_col:
            cond = cond & (F.col(date_col) >= F.lit(utc_date(start_us)))
    if end_us is not None:
        cond = cond & (F.col(time_col) <= ts_lit(end_us))
        if date_col:
            cond = cond & (F.col(date_col) <= F.lit(utc_date(end_us)))
    return cond
