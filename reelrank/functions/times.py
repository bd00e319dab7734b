"""Time conversions that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add, timestamp_diff

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_time(epoch_s: Column | str) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("SECOND", epoch_s, expr(_EPOCH))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to whole seconds since the Unix epoch."""
    return timestamp_diff("SECOND", expr(_EPOCH), timestamp)


def epoch_microseconds(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to microseconds since the Unix epoch."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp)
