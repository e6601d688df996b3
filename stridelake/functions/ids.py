"""Activity ids: an activity's start second as the number yyyyMMddHHmmss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def activity_id_of(ts: Column) -> Column:
    """yyyyMMddHHmmss of a TIMESTAMP_NTZ as BIGINT, computed arithmetically."""
    return (F.year(ts).cast("long") * 10_000_000_000 + F.month(ts).cast("long") * 100_000_000
            + F.dayofmonth(ts).cast("long") * 1_000_000 + F.hour(ts).cast("long") * 10_000
            + F.minute(ts).cast("long") * 100 + F.second(ts).cast("long"))


def start_of_activity_id(activity_id: Column) -> Column:
    """The TIMESTAMP_NTZ an activity id encodes."""
    a = activity_id
    return F.make_timestamp_ntz(
        (a / 10_000_000_000).cast("int"), (a / 100_000_000 % 100).cast("int"),
        (a / 1_000_000 % 100).cast("int"), (a / 10_000 % 100).cast("int"),
        (a / 100 % 100).cast("int"), (a % 100).cast("int"))


def activity_id_between(activity_id: Column, lo: dt.date | None, hi: dt.date | None) -> Column:
    """The id range of activities started on days lo to hi (either end open
    when None). An id is its start as yyyyMMddHHmmss, so a start-date range
    is an id range; applied to samples it lets the Parquet reader skip row
    groups by their min/max statistics."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (activity_id >= F.lit(int(lo.strftime("%Y%m%d")) * 1_000_000))
    if hi is not None:
        cond = cond & (activity_id <= F.lit(int(hi.strftime("%Y%m%d")) * 1_000_000 + 235959))
    return cond


def month_between(month: Column, lo: dt.date | None, hi: dt.date | None) -> Column:
    """The yyyyMM partition values of start days lo to hi (either end open when None)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (month >= F.lit(lo.year * 100 + lo.month))
    if hi is not None:
        cond = cond & (month <= F.lit(hi.year * 100 + hi.month))
    return cond
