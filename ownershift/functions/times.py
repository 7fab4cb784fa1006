"""Time buckets that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, computed from whole seconds since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
