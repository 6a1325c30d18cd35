"""Time rules for the two clocks: post creation time and load (fetch) time.

All day and hour values are computed from epoch arithmetic, so they are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
# Timestamps are 64-bit microseconds.
_MOST_SECONDS = 9_223_372_036_854
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_epoch_seconds(created_utc: Column | str) -> Column:
    """Float epoch seconds rounded half away from zero to whole seconds.

    23:59:59.5 therefore belongs to the next day.  Null, NaN and values out of
    the timestamp range give null.
    """
    seconds = F.round(_col(created_utc), 0).try_cast("long")
    return F.when(seconds.between(-_MOST_SECONDS, _MOST_SECONDS), seconds)


def finite(value: Column | str) -> Column:
    """The number, or null for NaN and the infinities."""
    value = _col(value)
    return F.when(F.abs(value) < float("inf"), value)


def created_ts(created_utc: Column | str) -> Column:
    """Creation instant from float epoch seconds, rounded to whole seconds."""
    return F.timestamp_seconds(rounded_epoch_seconds(created_utc))


def created_date(created_utc: Column | str) -> Column:
    """UTC calendar day of the rounded creation time."""
    secs = rounded_epoch_seconds(created_utc)
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """An instant as float epoch seconds, keeping microseconds."""
    return F.unix_micros(_col(ts)) / F.lit(1e6)


def ingest_date(ts: Column | str) -> Column:
    """UTC day of a load-time instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def ingest_hour(ts: Column | str) -> Column:
    """UTC hour of a load-time instant as a two-digit string, '00' to '23'."""
    hour = F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
