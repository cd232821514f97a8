"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window, aligned to the Unix epoch (midnight UTC)."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    day = timedelta(days=1)
    midnight = unix_seconds(window_start(timestamp, day))
    return date_from_unix_date((midnight / day.total_seconds()).cast("int"))
