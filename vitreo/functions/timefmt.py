"""Time rendering in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Built from epoch microseconds, so neither the session time zone nor daylight-saving
    gaps can shift it. Formatting or truncating the result is then zone-free.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_format(ts: str | Column, pattern: str) -> Column:
    """Render an instant in UTC with a datetime pattern, e.g. ``yyyyMMddHHmmss``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))
