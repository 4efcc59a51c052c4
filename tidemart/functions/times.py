"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc`` and plain casts convert a ``timestamp_ntz`` through the session time zone,
which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_micros,
)

_EPOCH = "1970-01-01"


def timestamp(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def start_of_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def to_instant(ts: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant. Streaming watermarks accept only instants."""
    return timestamp_seconds((ts - timestamp(_EPOCH)).cast("decimal(20,6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`to_instant`."""
    return timestamp(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(instant)
