"""Jobs without reference SQL, checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pandas as pd
import pytest

from stridelake import jobs
from stridelake.operators import forecast, load


def test_fitness_fatigue_matches_the_recursion(spark, sf001):
    daily = {(r["athlete_id"], r["activity_date"]): r["daily_stress_score"]
             for r in jobs.daily_stress(spark, sf001).collect()}
    got = {(r["athlete_id"], r["day"]): r for r in jobs.fitness_fatigue(spark, sf001).collect()}
    hi = dt.date(2025, 12, 31)
    expected_rows = 0
    for athlete in {a for a, _ in daily}:
        day = min(d for a, d in daily if a == athlete)
        fit = fat = 0.0
        while day <= hi:
            load = daily.get((athlete, day), 0.0)
            fit = fit + (load - fit) / 42
            fat = fat + (load - fat) / 7
            row = got[(athlete, day)]
            assert row["load"] == pytest.approx(load)
            assert row["fitness"] == pytest.approx(fit, rel=1e-9, abs=1e-9)
            assert row["fatigue"] == pytest.approx(fat, rel=1e-9, abs=1e-9)
            assert row["form"] == pytest.approx(fit - fat, rel=1e-9, abs=1e-9)
            expected_rows += 1
            day += dt.timedelta(days=1)
    assert len(got) == expected_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recovery_model_is_no_worse_than_athlete_means(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    pred = jobs.recovery_model(spark, tables).toPandas()
    sleep = os.path.join(tables, "sleep_store.parquet")
    con = duckdb.connect()
    test = con.execute(f"""
        WITH t AS (SELECT athlete_id, avg(avg_overnight_hrv) AS m FROM '{sleep}'
                   WHERE sleep_id < DATE '2025-09-01' AND avg_overnight_hrv IS NOT NULL GROUP BY athlete_id),
             g AS (SELECT avg(avg_overnight_hrv) AS m FROM '{sleep}'
                   WHERE sleep_id < DATE '2025-09-01' AND avg_overnight_hrv IS NOT NULL)
        SELECT s.athlete_id, s.sleep_id, s.avg_overnight_hrv, coalesce(t.m, g.m) AS base
        FROM '{sleep}' s LEFT JOIN t USING (athlete_id), g
        WHERE s.sleep_id >= DATE '2025-09-01' AND s.avg_overnight_hrv IS NOT NULL""").df()
    assert len(pred) == len(test)
    test["sleep_id"] = pd.to_datetime(test["sleep_id"]).dt.date
    pred["sleep_id"] = pd.to_datetime(pred["sleep_id"]).dt.date
    merged = test.merge(pred, on=["athlete_id", "sleep_id"])
    model_mae = (merged["predicted_hrv"] - merged["avg_overnight_hrv_x"]).abs().mean()
    base_mae = (merged["base"] - merged["avg_overnight_hrv_x"]).abs().mean()
    assert model_mae <= base_mae + 1e-9


def test_dashboard_refresh_sections(spark, sf001):
    feed = jobs.dashboard_refresh(spark, sf001)
    counts = {r["section"]: r["count"] for r in feed.groupBy("section").count().collect()}
    assert counts["kpi"] == 3 * jobs.period_kpis(spark, sf001).count()
    assert counts["weekly_volume"] == jobs.weekly_zone_volume(spark, sf001).count()
    shown = {(r["athlete_id"], r["activity_id"], r["label"]): (r["value"], r["text"], r["position"])
             for r in feed.where("section = 'activity'").collect()}
    detail = jobs.activity_detail(spark, sf001).collect()
    assert detail and len(shown) == 8 * len(detail)
    for r in detail:
        for name in ("distance_km", "timer_minutes", "total_ascent", "avg_hr", "workout_rpe", "workout_feel"):
            assert shown[r["athlete_id"], r["activity_id"], name] == (r[name], None, r["position"])
        assert shown[r["athlete_id"], r["activity_id"], "sport"] == (None, r["sport"], r["position"])
        assert shown[r["athlete_id"], r["activity_id"], "start_time_gmt"] == (None, str(r["start_time_gmt"]), r["position"])
    assert counts.get("daily_stress", 0) == jobs.daily_stress(spark, sf001, "2025-09-01", "2025-09-30").count()


def test_report_labels_match_python_formatting(spark, sf001):
    kpis = {r["athlete_id"]: r for r in jobs.period_kpis_all_presets(spark, sf001).collect()
            if r["preset"] == "this_month"}
    for r in jobs.report_labels(spark, sf001).collect():
        k = kpis[r["athlete_id"]]
        assert r["distance_label"] == f"{k['total_km']:.2f} km"
        assert r["time_label"] == f"{k['timer_minutes']:.0f} min"
        assert r["sessions_label"] == str(k["sessions"])


def test_training_monotony_matches_seven_day_vectors(spark, sf001):
    import numpy as np
    daily = {}
    for r in jobs.daily_stress(spark, sf001).collect():
        week = r["activity_date"] - dt.timedelta(days=r["activity_date"].weekday())
        daily.setdefault((r["athlete_id"], week), [0.0] * 7)[r["activity_date"].weekday()] = r["daily_stress_score"]
    got = {(r["athlete_id"], r["week_start"]): r for r in jobs.training_monotony(spark, sf001).collect()}
    assert got.keys() == daily.keys()
    for key, days in daily.items():
        values = np.array(days)
        sd = values.std()
        row = got[key]
        assert row["weekly_stress"] == pytest.approx(values.sum())
        assert row["sd_daily_stress"] == pytest.approx(sd, rel=1e-6, abs=1e-9)
        if sd > 1e-9:
            assert row["monotony"] == pytest.approx(values.mean() / sd, rel=1e-6)
            assert row["strain"] == pytest.approx(values.sum() * values.mean() / sd, rel=1e-6)


def test_seven_equal_days_have_no_monotony(spark):
    days = [(1, dt.date(2025, 3, 3) + dt.timedelta(days=i), 61.7) for i in range(7)] + [(2, dt.date(2025, 3, 3), 61.7)]
    rows = load.training_monotony(spark.createDataFrame(days, "athlete_id long, activity_date date, daily_stress_score double"))
    got = {r["athlete_id"]: r["monotony"] for r in rows.collect()}
    assert got[1] is None and got[2] == pytest.approx(1 / 6 ** 0.5)


def test_recovery_model_finds_an_effect_of_stress(spark):
    """Nights made up for this test, in which a hard day lowers the next night's HRV."""
    rng, start = random.Random(8), dt.date(2025, 5, 1)
    days, nights = [], []
    for athlete in range(6):
        for i in range(150):
            stress = rng.choice([0.0, 50.0, 100.0])
            days.append((athlete, start + dt.timedelta(days=i), stress))
            nights.append((athlete, start + dt.timedelta(days=i + 1), 60.0 + 5 * athlete - 0.2 * stress + rng.gauss(0, 1)))
    got = forecast.recovery_model(
        spark.createDataFrame(nights, "athlete_id long, sleep_id date, avg_overnight_hrv double"),
        spark.createDataFrame(days, "athlete_id long, activity_date date, daily_stress_score double")).toPandas()
    mean = pd.DataFrame([n for n in nights if n[1] < dt.date(2025, 9, 1)]).groupby(0)[2].mean()
    error = (got["predicted_hrv"] - got["avg_overnight_hrv"]).abs().mean()
    assert error < 0.5 * (got["athlete_id"].map(mean) - got["avg_overnight_hrv"]).abs().mean()
