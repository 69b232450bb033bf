"""UTC time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(ts: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time like ``2026-03-27 20:00:00``."""
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        ts = ts.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(ts)))


def moment(as_of: str | dt.datetime | None) -> Column:
    """The given time, or now."""
    return F.current_timestamp() if as_of is None else utc(as_of)


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000.0)
