"""Reusable column expressions. Everything here stays inside the JVM."""

from marquee.functions.keyed import keyed_uniform, keyed_fold
from marquee.functions.times import epoch_seconds_utc, utc_from_epoch_seconds
from marquee.functions.vectors import squared_distance, nearest_centre

__all__ = ["keyed_uniform", "keyed_fold", "epoch_seconds_utc", "utc_from_epoch_seconds", "squared_distance", "nearest_centre"]
