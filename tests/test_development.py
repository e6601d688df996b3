"""Long-term development against plain loops: recovery baselines, speed at heart rate, phases and speed summaries."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from stridelake import jobs
from stridelake.functions.periods import PRESETS, period_bounds
from stridelake.operators import phases, speed_summaries

NIGHT = dt.date(2025, 3, 1)
DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_at_heart_rate_equals_a_plain_loop(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    edges = defaultdict(lambda: [0, 153, 173, 188, 195, 204])
    for r in jobs.athlete_zones(spark, tables).where("zone_kind = 'hr'").orderBy("athlete_id", "zone").collect():
        edges[r["athlete_id"]] = [*(edges[r["athlete_id"]][:r["zone"] - 1]), r["lower_edge"], r["upper_edge"]]
    months = {(r["athlete_id"], r["activity_id"]): r["start_time_gmt"].date().replace(day=1)
              for r in spark.read.parquet(f"{tables}/activity_store.parquet").collect() if r["sport"] == "running" and r["start_time_gmt"]}
    speeds = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/sample_store.parquet").collect():
        month, bounds = months.get((r["athlete_id"], r["activity_id"])), edges[r["athlete_id"]]
        if month and (r["heart_rate"] or 0) > 0 and r["speed"] is not None and 0 < r["speed"] * 3.6 < 30:
            zone = [z for z in range(1, 6) if (bounds[z - 1] < r["heart_rate"] <= bounds[z]) or (z == 1 and r["heart_rate"] == bounds[0])]
            if zone:
                speeds[r["athlete_id"], zone[0], month].append(r["speed"] * 3.6)
    got = {(r["athlete_id"], r["hr_zone"], r["month"]): (r["samples"], r["avg_speed_kmh"], r["change_kmh"])
           for r in jobs.speed_at_heart_rate(spark, tables).collect()}
    assert got.keys() == speeds.keys() and got
    before = {}
    for key in sorted(speeds):
        mean, last = statistics.fmean(speeds[key]), before.get(key[:2])
        assert got[key] == pytest.approx((len(speeds[key]), mean, None if last is None else mean - last), abs=1e-9)
        before[key[:2]] = mean


def every_cut(n, shortest):
    if n < 2 * shortest:
        yield (n,)
        return
    yield (n,)
    for first in range(shortest, n - shortest + 1):
        yield from ((first, *rest) for rest in every_cut(n - first, shortest))


def test_phases_equal_trying_all_cuts():
    rng = random.Random(9)
    for trial in range(150):
        n, shortest = rng.randrange(1, 15), rng.choice([1, 2, 3])
        load = np.array([float(rng.choice([0, 0, 10, 40, 41] if trial % 3 else [0, 7])) for _ in range(n)])
        if trial % 10 == 0:
            load[:] = load[0]
        per_phase = math.log(n) * float(np.mean(np.diff(load) ** 2)) if n > 1 else 0.0
        costs = {}
        for cut in every_cut(n, shortest):
            parts = np.split(load, np.cumsum(cut)[:-1])
            costs[cut] = sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + per_phase * len(cut)
        least = min(costs.values()) + 1e-9 * float((load ** 2).sum())
        best = min((c for c in costs if costs[c] <= least), key=lambda c: (len(c), c))
        assert tuple(phases.best_cut(load, shortest)) == best, load
        assert phases.best_cut(load * 2, shortest) == phases.best_cut(load, shortest)


def test_phases_fill_weeks_without_a_row(spark):
    monday = dt.date(2025, 1, 6)
    rows = [(1, monday + 7 * DAY * w, 100.0 if w < 5 else 20.0) for w in (0, 1, 2, 3, 4, 10, 11, 12, 13)] + [(2, monday, 5.0)]
    got = [tuple(r) for r in phases.training_phases(spark.createDataFrame(rows, "athlete_id long, week_start date, weekly_stress double")).collect()]
    weeks = lambda w: monday + 7 * DAY * w
    assert sorted(got) == [(1, 1, weeks(0), weeks(4), 5, 100.0), (1, 2, weeks(5), weeks(13), 9, pytest.approx(80 / 9)), (2, 1, monday, monday, 1, 5.0)]


def test_speed_percentiles_are_within_their_rank_error_and_read_samples_once(spark, data_root, tmp_path):
    tables, folder = os.path.join(data_root, "sf0.1"), str(tmp_path / "summaries")
    activities, samples = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("activity_store", "sample_store"))
    speed_summaries.summarise_new_runs(activities.where("activity_id % 3 > 0"), samples, folder)
    files = set(os.listdir(folder))
    speed_summaries.summarise_new_runs(activities, samples.where("activity_id % 3 = 0"), folder)  # stored runs' samples aren't there any more
    assert files < set(os.listdir(folder))
    speed_summaries.summarise_new_runs(activities, samples.limit(0), folder)
    summaries = speed_summaries.read_summaries(spark, folder)
    periods = {p: period_bounds(p, "2025-09-24") for p in PRESETS} | {"one_day": (dt.date(2025, 5, 4), dt.date(2025, 5, 4))}
    dates = {(r["athlete_id"], r["activity_id"]): r["start_time_gmt"].date() for r in activities.collect() if r["sport"] == "running" and r["start_time_gmt"]}
    speeds = defaultdict(list)
    for r in samples.where("speed > 0 and speed * 3.6 < 30").select("athlete_id", "activity_id", "speed").collect():
        for name, (start, end) in periods.items():
            if start <= dates.get((r["athlete_id"], r["activity_id"]), dt.date.min) <= end:
                speeds[r["athlete_id"], name].append(r["speed"] * 3.6)
    got = {(r["athlete_id"], r["preset"]): r for r in speed_summaries.speed_percentiles(summaries, periods).collect()}
    assert got.keys() == speeds.keys() and got
    for key, row in got.items():
        ordered, n = np.sort(speeds[key]), len(speeds[key])
        assert row["n_speeds"] == n
        for q, value in ((0.5, row["p50_kmh"]), (0.9, row["p90_kmh"]), (0.99, row["p99_kmh"])):
            first, last = np.searchsorted(ordered, value, "left") + 1, np.searchsorted(ordered, value, "right")
            wanted, off = math.ceil(round(q * n, 6)), 0 if n < 100 else 0.01 * n
            assert first <= last and first - off <= wanted <= last + off


def test_small_groups_have_exact_percentiles(spark, tmp_path):
    activities = spark.createDataFrame([(1, i, "running", dt.datetime(2025, 9, 1)) for i in range(9)],
                                       "athlete_id long, activity_id long, sport string, start_time_gmt timestamp_ntz")
    values = [v / 10 for v in range(1, 80)]
    samples = spark.createDataFrame([(1, i % 9, v) for i, v in enumerate(values)], "athlete_id long, activity_id long, speed double")
    speed_summaries.summarise_new_runs(activities, samples, str(tmp_path / "s"))
    row, = speed_summaries.speed_percentiles(speed_summaries.read_summaries(spark, str(tmp_path / "s")),
                                             {"all": (dt.date(2025, 1, 1), dt.date(2025, 12, 31))}).collect()
    assert [row[f"p{q}_kmh"] for q in (50, 90, 99)] == [values[math.ceil(q * 79 / 100) - 1] * 3.6 for q in (50, 90, 99)]
