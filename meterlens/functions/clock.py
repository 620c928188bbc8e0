"""Comparing local wall-clock reading times with UTC landing instants.

Reading times (``ts``) are the meter's local wall clock with no zone, while
``landed_at`` and ``updated_at`` are UTC instants.  Jobs compare the two as
wall-clock values, taking the instant's UTC date and time.  These helpers do so
in epoch microseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def instant_micros(instant: Column) -> Column:
    """Microseconds since the epoch of a UTC instant (a ``timestamp``)."""
    return F.unix_micros(instant)


def wall_clock_micros(local: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Built from the date and clock fields, which Spark reads without a zone;
    differences of timestamps would pass through the session zone and shift
    times inside daylight-saving gaps.
    """
    day = F.unix_date(F.to_date(local)).cast("long")
    seconds = (F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)).cast("long")
    return day * F.lit(MICROS_PER_DAY) + seconds * F.lit(1_000_000)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(instant: Column, local: Column) -> Column:
    """``instant - local`` in hours, both taken as wall-clock values."""
    return (instant_micros(instant) - wall_clock_micros(local)).cast("double") / F.lit(
        float(MICROS_PER_HOUR)
    )
