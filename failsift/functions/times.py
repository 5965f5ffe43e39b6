"""Date and time arithmetic on ``timestamp_ntz`` columns holding UTC values.

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, shifting
any that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
)

ALLOWED_DELAY = "24 hours"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def is_on_time() -> Column:
    """Check whether a result has a finish time and arrived at most ``ALLOWED_DELAY`` after it."""
    deadline = col("finished_at") + expr(f"interval {ALLOWED_DELAY}")
    return (col("received_at") <= deadline).eqNullSafe(True)


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch."""
    return seconds_between(expr(_EPOCH), timestamp)


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return timestamp_seconds(epoch_seconds(timestamp))


def as_timestamp_ntz(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``as_instant``."""
    return expr(_EPOCH) + unix_micros(instant) * expr("interval 1 microsecond")
