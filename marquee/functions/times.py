"""Epoch seconds to and from UTC wall-clock timestamps.

Ratings carry ``TIMESTAMP_NTZ`` values that mean UTC. Converting through
session-time-zone timestamps would shift them whenever a session runs in
another zone, so these conversions are plain arithmetic from the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_from_epoch_seconds(seconds: Column | str) -> Column:
    """A TIMESTAMP_NTZ holding the UTC wall-clock time of epoch seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", s.cast("bigint"), _epoch())


def epoch_seconds_utc(ts: Column | str) -> Column:
    """Whole epoch seconds of a UTC wall-clock TIMESTAMP_NTZ (floor)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", _epoch(), t)
