"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return _interval_to_micros(
        timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def interval_to_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to whole units, rounding toward negative infinity."""
    micros = _interval_to_micros(interval)
    unit_micros = F.lit(unit // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def floor_timestamp(timestamp: Column, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit`` since the Unix epoch."""
    return (
        timestamp - F.pmod(epoch_micros(timestamp), unit // MICROSECOND) * MICROSECOND
    )


def _interval_to_micros(interval: Column) -> Column:
    return F.call_function("div", interval, F.lit(MICROSECOND))
