"""Epoch-time expressions. Windows align to multiples of their size since the
epoch (UTC); integer arithmetic keeps negative times on the right side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, size: int) -> Column:
    """Largest multiple of ``size`` at or below ``value`` (integers); null if
    the type can't hold it."""
    return F.try_subtract(value, F.pmod(value, F.lit(size)))


def exact_div(value: Column, size: int) -> Column:
    """Floor of ``value / size`` for BIGINT values, without rounding through
    floating point."""
    return (floor_to(value, size).cast("decimal(20,0)") / F.lit(size)).cast("long")


def hour_start_of_seconds(ts_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as TIMESTAMP."""
    return F.timestamp_seconds(floor_to(ts_seconds, 3600))


def hour_start_of_millis(ts_millis: Column) -> Column:
    """Start of the UTC hour holding an epoch-milliseconds value, as TIMESTAMP."""
    return F.timestamp_millis(floor_to(ts_millis, 3_600_000))


def seconds_of_millis(ts_millis: Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, rounded down."""
    return exact_div(ts_millis, 1000)
