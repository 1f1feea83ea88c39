"""Time literals and window boundaries in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC.

    Naive Python datetimes would otherwise be read in the local zone of the
    Python process, so they travel as ISO text and are cast in the session
    zone, which the library keeps at UTC.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def epoch_window_start(column: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` (aligned to the epoch) holding ``column``."""
    us = seconds * 1_000_000
    start_us = F.call_function("div", F.unix_micros(column), F.lit(us)) * us
    return F.timestamp_micros(start_us)
