"""Time helpers that do not depend on the session time zone.

Order days, hours and windows are defined in UTC.  Working on epoch
microseconds keeps them correct whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return date_text(utc_day(ts))


def date_text(day: Column) -> Column:
    """A DATE as ``yyyy-MM-dd`` text."""
    return F.date_format(day, "yyyy-MM-dd")


def floor_to(ts: Column, micros: int) -> Column:
    """Round a timestamp down to an epoch-aligned multiple of ``micros``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP literal from ISO-8601 text read as UTC (``Z`` optional)."""
    stamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (stamp - epoch) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
