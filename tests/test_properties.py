"""Properties: the column expressions agree with plain Python on random
inputs, and the load jobs agree with each other."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake import jobs
from stridelake.functions import effort
from stridelake.functions.periods import PRESETS, period_bounds
from stridelake.functions.zones import HR_EDGES, SPEED_EDGES, hr_zone, speed_zone


def py_hr_zone(hr, include_lowest=True):
    if hr is None or hr < 0 or (hr == 0 and not include_lowest):
        return None
    for zone in range(1, 6):
        if hr <= HR_EDGES[zone]:
            return zone
    return None


def py_speed_zone(kmh):
    if kmh is None or kmh < 0:
        return None
    for zone in range(1, 6):
        if kmh < SPEED_EDGES[zone]:
            return zone
    return None


def py_total(rpe, feel):
    r = 90 if rpe is not None and rpe <= 4 else 100 if rpe is not None and rpe <= 6 else \
        115 if rpe is not None and rpe <= 8 else 130
    f = 10 if feel is not None and feel <= 30 else -10 if feel is not None and feel >= 70 else 0
    return (r + f) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 260)),
                          st.one_of(st.none(), st.floats(-1, 40, allow_nan=False)),
                          st.one_of(st.none(), st.integers(0, 12)),
                          st.one_of(st.none(), st.integers(0, 100))), min_size=1, max_size=200))
def test_expressions_match_python(spark, rows):
    df = spark.createDataFrame(rows, "hr int, kmh double, rpe int, feel int")
    got = df.select(hr_zone(F.col("hr")), hr_zone(F.col("hr"), include_lowest=False), speed_zone(F.col("kmh")),
                    effort.total_multiplier(F.col("rpe"), F.col("feel"))).collect()
    for (hr, kmh, rpe, feel), out in zip(rows, got):
        assert tuple(out) == (py_hr_zone(hr), py_hr_zone(hr, False), py_speed_zone(kmh), py_total(rpe, feel))


@settings(max_examples=50, deadline=None)
@given(st.dates(dt.date(2000, 1, 1), dt.date(2100, 12, 31)))
def test_periods_hold_as_of(day):
    for preset in PRESETS:
        start, end = period_bounds(preset, day)
        assert start <= end
        if preset in ("this_week", "this_month", "year_to_date"):
            assert start <= day <= end
        else:
            assert end < day
    assert period_bounds("this_week", day)[0].weekday() == 0
    assert period_bounds("last_month", day)[1] + dt.timedelta(days=1) == period_bounds("this_month", day)[0]


def test_zone_minutes_sum_to_zoned_samples(spark, sf001):
    minutes = jobs.time_in_zones(spark, sf001)
    zoned = jobs.ztrimp(spark, sf001)
    total = sum(F.col(f"z{i}_minutes") for i in range(1, 6))
    joined = minutes.join(zoned, ["athlete_id", "activity_id"]).select(
        F.round(total * 60).cast("long").alias("seconds"), "zoned_samples")
    assert joined.where(F.col("seconds") != F.col("zoned_samples")).count() == 0
    assert minutes.count() == zoned.count()


def test_daily_stress_sums_activity_stress(spark, sf001):
    daily = jobs.daily_stress(spark, sf001).agg(F.sum("daily_stress_score"), F.sum("activities_scored")).first()
    acts = jobs.activity_stress(spark, sf001).agg(F.sum("activity_stress"), F.count(F.lit(1))).first()
    assert abs(daily[0] - acts[0]) < 1e-6 and daily[1] == acts[1]


def test_period_bounds_at_calendar_edges():
    day = dt.date
    assert period_bounds("last_month", "2025-01-15") == (day(2024, 12, 1), day(2024, 12, 31))
    assert period_bounds("last_month", "2024-03-31") == (day(2024, 2, 1), day(2024, 2, 29))
    assert period_bounds("this_week", "2025-03-02") == (day(2025, 2, 24), day(2025, 3, 2))  # a Sunday
    assert period_bounds("last_week", "2025-01-01") == (day(2024, 12, 23), day(2024, 12, 29))
    assert period_bounds("year_to_date", "2025-01-01") == (day(2025, 1, 1), day(2025, 1, 1))
