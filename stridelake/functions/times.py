"""Wall-clock arithmetic on TIMESTAMP_NTZ columns, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of(interval: Column) -> Column:
    """The length of a day-time interval (one timestamp minus another) in seconds, as DOUBLE."""
    return interval.cast("decimal(20,6)").cast("double")


def micros(ts: Column) -> Column:
    """Microseconds since 1970 as BIGINT, for range windows."""
    since = ts - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def whole_second(ts: Column) -> Column:
    """The timestamp without its fraction of a second."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def after_seconds(ts: Column, seconds: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
