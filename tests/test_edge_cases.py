"""Hand-worked cases: zone boundaries, multipliers, zTRIMP, distance steps,
weeks, periods and activity ids, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.operators import distribution
from stridelake import schemas
from stridelake.functions import effort
from stridelake.functions.ids import activity_id_of, start_of_activity_id
from stridelake.functions.periods import period_bounds
from stridelake.functions.zones import hr_zone, speed_zone
from stridelake.operators import load, reports, volume

D = dt.datetime


def _samples(spark, rows):
    return spark.createDataFrame(rows, schemas.SAMPLE_STORE)


def _activities(spark, rows):
    full = [r + (None,) * (len(schemas.ACTIVITY_STORE.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.ACTIVITY_STORE)


def test_hr_zone_edges(spark):
    df = spark.createDataFrame([(v,) for v in [153, 154, 173, 174, 188, 189, 195, 196, 204, 205, 0, -1, None]],
                               "hr int")
    got = [r[0] for r in df.select(hr_zone(F.col("hr"))).collect()]
    assert got == [1, 2, 2, 3, 3, 4, 4, 5, 5, None, 1, None, None]
    strict = [r[0] for r in df.select(hr_zone(F.col("hr"), include_lowest=False)).collect()]
    assert strict[10] is None and strict[0] == 1


def test_speed_zone_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 12.99, 13.0, 16.0, 19.0, 21.0, 29.99, 30.0, -0.1, None]],
                               "kmh double")
    got = [r[0] for r in df.select(speed_zone(F.col("kmh"))).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5, None, None, None]


def test_multipliers(spark):
    df = spark.createDataFrame([(4, 30), (5, 31), (6, 69), (7, 70), (8, None), (9, 0), (None, 100)],
                               "rpe int, feel int")
    got = df.select(effort.rpe_multiplier(F.col("rpe")), effort.feel_adjustment(F.col("feel"))).collect()
    assert [tuple(r) for r in got] == [(0.9, 0.1), (1.0, 0.0), (1.0, 0.0), (1.15, -0.1), (1.15, 0.0),
                                       (1.3, 0.1), (1.3, -0.1)]
    assert df.select(effort.total_multiplier(F.lit(7), F.lit(25))).first()[0] == 1.25


def _ztrimp_case(spark, rpe=7, feel=25):
    start = D(2025, 3, 5, 7, 8, 9)
    hrs = [150] * 120 + [180] * 60 + [200] * 30 + [210] * 10
    rows = [(1, 20250305070809, start + dt.timedelta(seconds=i), i + 1, hr, None, None, None, None, None)
            for i, hr in enumerate(hrs)]
    acts = _activities(spark, [(1, 20250305070809, "running", start, 1000.0, None, 240.0, None, None, None, None,
                                None, None, None, rpe, feel)])
    return acts, _samples(spark, rows)


def test_ztrimp_and_stress_worked_example(spark):
    acts, samples = _ztrimp_case(spark)
    z = load.ztrimp(acts, samples).first()
    assert z["ztrimp"] == pytest.approx(7.5) and z["zoned_samples"] == 210
    minutes = load.time_in_zones(acts, samples).first()
    assert [minutes[f"z{i}_minutes"] for i in range(1, 6)] == pytest.approx([2, 0, 1, 0, 0.5])
    s = load.activity_stress(acts, samples).first()
    assert s["activity_stress"] == pytest.approx(9.375)


def test_activity_without_heart_rate(spark):
    acts, samples = _ztrimp_case(spark)
    samples = samples.withColumn("heart_rate", F.lit(None).cast("int"))
    assert load.activity_load(acts, samples).first()["ztrimp"] is None
    assert load.daily_stress(acts, samples).count() == 0
    assert load.daily_stress(acts, samples).columns == ["athlete_id", "activity_date", "activities_scored",
                                                        "daily_stress_score"]


def test_all_unzoned_heart_rates_give_zero(spark):
    acts, samples = _ztrimp_case(spark)
    samples = samples.withColumn("heart_rate", F.lit(230))
    row = load.ztrimp(acts, samples).first()
    assert row["ztrimp"] == 0.0 and row["zoned_samples"] == 0


def test_distance_steps_and_week_boundary(spark):
    start = D(2025, 3, 2, 23, 59, 57)
    dist = [5.0, 8.0, None, 15.0, 14.0]
    rows = [(1, 20250302235957, start + dt.timedelta(seconds=i), i + 1, 150, None, None, d, 3.0, None)
            for i, d in enumerate(dist)]
    acts = _activities(spark, [(1, 20250302235957, "running", start)])
    out = volume.distance_deltas(acts, _samples(spark, rows), as_of="2025-03-10").orderBy("record_number").collect()
    assert [r["distance_delta"] for r in out] == [0.0, 3.0, 0.0, 0.0, -1.0]
    assert [r["week_start"] for r in out] == [dt.date(2025, 2, 24)] * 3 + [dt.date(2025, 3, 3)] * 2


def test_dense_grid_zero_fills_zones(spark):
    start = D(2025, 3, 4, 7, 0, 0)
    rows = [(1, 20250304070000, start + dt.timedelta(seconds=i), i + 1, 150, None, None, float(i), 2.0, None)
            for i in range(10)]
    acts = _activities(spark, [(1, 20250304070000, "running", start)])
    out = volume.weekly_zone_volume(acts, _samples(spark, rows), as_of="2025-03-10").orderBy("speed_zone").collect()
    assert [r["distance_m"] for r in out] == [9.0, 0.0, 0.0, 0.0, 0.0]
    no_speed = _samples(spark, [r[:8] + (None, None) for r in rows])
    assert volume.weekly_zone_volume(acts, no_speed, as_of="2025-03-10").count() == 0


def test_period_presets():
    as_of = "2024-03-06"
    assert period_bounds("this_week", as_of) == (dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    assert period_bounds("last_week", as_of) == (dt.date(2024, 2, 26), dt.date(2024, 3, 3))
    assert period_bounds("this_month", as_of) == (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert period_bounds("last_month", as_of) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert period_bounds("year_to_date", as_of) == (dt.date(2024, 1, 1), dt.date(2024, 3, 6))


def test_activity_id_round_trip(spark):
    df = spark.createDataFrame([(D(2024, 3, 5, 7, 8, 9),)], "ts timestamp_ntz")
    row = df.select(activity_id_of(F.col("ts")).alias("id")).select(
        "id", start_of_activity_id(F.col("id")).alias("back")).first()
    assert row["id"] == 20240305070809 and row["back"] == D(2024, 3, 5, 7, 8, 9)


def test_report_labels_round_half_even_on_binary_value(spark):
    kpis = spark.createDataFrame(
        [(1, 0.125, 94.5, 3, dt.date(2025, 9, 1), dt.date(2025, 9, 30)), (2, 1234.155, 95.5, 1,
                                                                             dt.date(2025, 9, 1),
                                                                             dt.date(2025, 9, 30))],
        "athlete_id long, total_km double, timer_minutes double, sessions long, start_date date, end_date date")
    got = {r["athlete_id"]: r for r in reports.labels_of(kpis).collect()}
    assert got[1]["distance_label"] == f"{0.125:.2f} km" == "0.12 km"
    assert got[1]["time_label"] == f"{94.5:.0f} min"
    assert got[2]["distance_label"] == f"{1234.155:.2f} km"
    assert got[2]["time_label"] == f"{95.5:.0f} min"
    assert got[1]["period_label"] == "01/09/2025 au 30/09/2025"


def test_zone_edges_scale_with_the_heart_rate_reached(spark):
    athletes = spark.createDataFrame([(1, [0, 1, 2, 3, 4, 5]), (2, None), (3, None)], "athlete_id long, hr_zone_edges array<int>")
    profile = spark.createDataFrame([(1, 10, 190), (2, 3, 12), (4, 5, 204)], "athlete_id long, n_hr long, hr_p99 int")
    got = {r["athlete_id"]: (r["proposed_hr_edges"], r["set_hr_edges"]) for r in distribution.zone_edges_from_profile(athletes, profile).collect()}
    assert got == {1: ([0, 143, 161, 175, 182, 190], [0, 1, 2, 3, 4, 5]), 2: (None, None), 3: (None, None), 4: ([0, 153, 173, 188, 195, 204], None)}
