"""Time bucketing aligned to a query start rather than the epoch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from costscope.functions.text import col_

UTC = dt.timezone.utc


def as_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a parameter into an aware UTC datetime; a bare date means midnight UTC."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    return F.lit(as_utc(value)).cast("timestamp")


def in_range(ts: Column | str, start, end) -> Column:
    """Half-open ``start <= ts < end`` with literal bounds, so it reaches the scan."""
    c = col_(ts)
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def bucket_start(ts: Column | str, start, seconds: int) -> Column:
    """Start of the fixed-length bucket holding ``ts``: start + k * seconds."""
    start_us = int(as_utc(start).timestamp() * 1_000_000)
    period_us = seconds * 1_000_000
    micros = F.unix_micros(col_(ts))
    offset = micros - F.lit(start_us)
    return F.timestamp_micros(micros - F.pmod(offset, F.lit(period_us)))
