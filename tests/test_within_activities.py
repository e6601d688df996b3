"""Searches within activities against plain loops, on the given tables and on made-up samples."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stridelake import jobs, schemas
from stridelake.operators import efforts, laps, overlaps, spikes

T0 = dt.datetime(2025, 5, 4, 1, 59, 30)
FOLDERS = ["sf0.01", "odd"]


def second(s: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def table(spark, name, rows):
    """Rows given as dicts; what they leave out is NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def stored(spark, data_root, folder, name):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def by_activity(samples):
    out = defaultdict(list)
    for r in samples.collect():
        out[r["athlete_id"], r["activity_id"]].append(r)
    return out


def plain_best_efforts(activities, samples, targets):
    runs = {(r["athlete_id"], r["activity_id"]) for r in activities.collect() if r["sport"] == "running"}
    best = {}
    for (athlete, activity), rows in by_activity(samples).items():
        if (athlete, activity) not in runs:
            continue
        covered, far = {}, 0
        for r in sorted((r for r in rows if r["timestamp"] and r["distance"] is not None), key=lambda r: r["timestamp"]):
            far = max(far, round(r["distance"] * 100)) if covered else round(r["distance"] * 100)
            covered[r["timestamp"]] = far
        points = list(covered.items())
        for target in targets:
            end = 0
            for begun, start in points:  # the first sample far enough on only ever moves forward
                while end < len(points) and points[end][1] - start < round(target * 100):
                    end += 1
                if end < len(points):
                    found = ((points[end][0] - begun).total_seconds(), activity, begun)
                    best[athlete, target] = min(best.get((athlete, target), found), found)
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_efforts_equal_a_plain_search_on_stored_runs(spark, data_root, folder):
    activities, samples = (stored(spark, data_root, folder, t) for t in ("activity_store", "sample_store"))
    got = {(r["athlete_id"], r["target_m"]): tuple(r)[2:] for r in jobs.best_efforts(spark, os.path.join(data_root, folder)).collect()}
    assert got == plain_best_efforts(activities, samples, efforts.DISTANCES) and got


def test_best_efforts_equal_all_pairs_on_runs_with_pauses_steps_back_and_ties(spark):
    rng, rows, targets = random.Random(4), [], (50.0, 120.5, 400.0)
    for activity in range(1, 13):
        at = distance = 0.0
        for n in range(80):
            at += rng.choice([0, 1, 1, 1, 2, 0.5, 60 if n == 40 else 1])
            distance += rng.choice([5, 5, 5, 0, -3, 10])
            rows.append({"athlete_id": activity % 2, "activity_id": activity, "record_number": n, "timestamp": second(at) if n % 17 else None,
                         "distance": distance if n % 13 else None})
    samples = table(spark, "sample_store", rows)
    activities = table(spark, "activity_store", [{"athlete_id": a % 2, "activity_id": a, "sport": "Running" if a == 12 else "running"} for a in range(1, 13)])
    best = {}
    for (athlete, activity), own in by_activity(samples).items():
        own = [r for r in own if r["timestamp"] and r["distance"] is not None]
        covered = {r["timestamp"]: max(round(o["distance"] * 100) for o in own if o["timestamp"] <= r["timestamp"]) for r in own}
        for target in targets:
            found = [((end - start).total_seconds(), activity, start) for start in covered for end in covered
                     if end > start and covered[end] - covered[start] >= target * 100]
            if found and activity != 12:
                best[athlete, target] = min([min(found), *([best[athlete, target]] if (athlete, target) in best else [])])
    got = efforts.best_efforts(activities, samples, targets).collect()
    assert {(r["athlete_id"], r["target_m"]): tuple(r)[2:] for r in got} == best and best


@pytest.mark.parametrize("max_gap", [10, 3])
def test_samples_fill_every_second_but_pauses(spark, max_gap):
    times = [0.0, 0.4, 0.9, 1.0, 4.2, 7.9, 17.9, 30.0, 30.0, None, 41.0, 86_400.0 * 30]
    rows = [{"athlete_id": 1, "activity_id": a, "record_number": i, "timestamp": None if t is None else second(t + a / 10), "heart_rate": i if i % 4 else None}
            for a in (1, 2) for i, t in enumerate(times)]
    samples = table(spark, "sample_store", rows)
    expected = set()
    for (athlete, activity), own in by_activity(samples).items():
        last = {}
        for r in sorted((r for r in own if r["timestamp"]), key=lambda r: (r["timestamp"], r["record_number"])):
            last[r["timestamp"].replace(microsecond=0)] = r
        order = sorted(last)
        for at, following in zip(order, [*order[1:], None]):
            gap = int((following - at).total_seconds()) if following else 1
            for i in range(gap if gap <= max_gap else 1):
                expected.add((athlete, activity, at + dt.timedelta(seconds=i), i == 0, last[at]["record_number"], last[at]["heart_rate"]))
    got = [tuple(r)[:6] for r in efforts.second_by_second_samples(samples, max_gap).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_power_curve_equals_trying_every_stretch(spark):
    rng, rows = random.Random(12), []
    for activity in range(1, 9):
        at = 0
        for n in range(120):
            at += rng.choice([1, 1, 1, 2, 3, 15 if n % 40 == 0 else 1])
            rows.append({"athlete_id": activity % 2, "activity_id": activity, "record_number": n, "timestamp": second(at + 0.25),
                         "power": rng.choice([None, 0, 200, 210] if rng.random() < 0.2 else [150, 200, 250])})
    samples = table(spark, "sample_store", rows)
    sports = {a: None if a == 8 else "cycling" if a % 4 else "Cycling" for a in range(1, 9)}
    activities = table(spark, "activity_store", [{"athlete_id": a % 2, "activity_id": a, "sport": s} for a, s in sports.items()])
    powers = defaultdict(dict)
    for r in efforts.second_by_second_samples(samples).collect():
        powers[r["athlete_id"], r["activity_id"]][r["second"]] = r["power"]
    best = {}
    for (athlete, activity), by_second in powers.items():
        for start in by_second if sports[activity] else ():
            for d in (1, 5, 20):
                stretch = [by_second.get(start + dt.timedelta(seconds=i)) for i in range(d)]
                if None not in stretch:
                    key, found = (athlete, sports[activity], d), (-sum(stretch) / d, activity, start)
                    best[key] = min(best.get(key, found), found)
    got = {tuple(r)[:3]: (-r["avg_power"], r["activity_id"], r["started_at"]) for r in efforts.power_curve(activities, samples, (1, 5, 20, 5000)).collect()}
    assert got == best and len(best) > 6


@pytest.mark.parametrize("folder", FOLDERS)
def test_spikes_equal_a_plain_version(spark, data_root, folder, tmp_path):
    tables = os.path.join(data_root, folder)
    activities = {tuple(r) for r in stored(spark, data_root, folder, "activity_store").select("athlete_id", "activity_id").collect()}
    expected, counted = set(), {}
    for key, rows in by_activity(stored(spark, data_root, folder, "sample_store")).items():
        rows = sorted((r for r in rows if r["heart_rate"] is not None), key=lambda r: r["record_number"])
        if key not in activities or not rows:
            continue
        rates, own = [r["heart_rate"] for r in rows], set()
        for i, rate in enumerate(rates):
            near = rates[max(0, i - 5):i + 6]
            m = statistics.median(near)
            if abs(rate - m) > max(10, 5 * statistics.median(abs(x - m) for x in near)):
                own.add((*key, rows[i]["record_number"]))
        expected |= own
        counted[key] = (len(rates), len(own))
    out = str(tmp_path / "spikes")
    report = jobs.heart_rate_spikes(spark, tables, spikes_folder=out).collect()
    assert {tuple(r)[:3] for r in spark.read.parquet(out).collect()} == expected and expected
    assert {tuple(r)[:2]: tuple(r)[2:4] for r in report} == counted
    zones = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.time_in_zones(spark, tables).collect()}
    for r in report:
        assert tuple(r)[4:9] == pytest.approx(zones[tuple(r)[:2]])
        assert all(0 <= clean <= raw for raw, clean in zip(tuple(r)[4:9], tuple(r)[9:]))


def test_a_median_of_few_and_of_even_numbers(spark):
    samples = table(spark, "sample_store", [{"athlete_id": 1, "activity_id": 1, "record_number": i, "heart_rate": h}
                                            for i, h in enumerate([100, 100, 180, 101])] + [{"athlete_id": 1, "activity_id": 2, "record_number": 1, "heart_rate": 90}])
    found = spikes.spike_samples(samples, samples).distinct().collect()
    assert [(r["record_number"], r["median_bpm"]) for r in found] == [(2, 100.5)]


def plain_groups(rows):
    """Join recordings that overlap until nothing changes."""
    group = {a: a for a, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, start, end in rows:
            for b, other, _ in rows:
                if (start == other or start < other < end) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_overlaps_equal_comparing_all_pairs(spark):
    rng, rows = random.Random(8), []
    for activity in range(240):
        rows.append({"athlete_id": activity % 3, "activity_id": activity * 7 % 241, "start_time_gmt": second(rng.randrange(0, 6 * 86_400, 900)),
                     "total_elapsed_time_s": rng.choice([None, float("nan"), -5.0, 0.0, 900.0, 900.0, 3600.0, 4000.5, 90_000.0 * (activity < 12)])})
    rows += [{"athlete_id": 1, "activity_id": 999}]
    got = {(r["athlete_id"], r["activity_id"]): r for r in overlaps.overlapping_activities(table(spark, "activity_store", rows)).collect()}
    assert len(got) == 240
    for athlete in range(3):
        own = [(r["activity_id"], r["start_time_gmt"], r["total_elapsed_time_s"]) for r in rows[:-1] if r["athlete_id"] == athlete]
        own = [(a, s, e if e is not None and e > 0 else 0.0) for a, s, e in own]
        groups = plain_groups([(a, s, s + dt.timedelta(seconds=e)) for a, s, e in own])
        lasts = {a: e for a, _, e in own}
        for a, group in groups.items():
            members = [b for b in groups if groups[b] == group]
            assert got[athlete, a]["group_id"] == group and got[athlete, a]["recordings"] == len(members)
            assert got[athlete, a]["longest"] == (a == min(members, key=lambda b: (-lasts[b], b)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_lap_samples_equal_a_plain_loop(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    records = defaultdict(list)
    for r in jobs.normalize_records(spark, tables).collect():
        if r["timestamp"]:
            records[r["source_path"]].append(r)
    file_laps = defaultdict(list)
    for lap in jobs.normalize_laps(spark, tables).collect():
        file_laps[lap["source_path"]].append(lap)
    expected = {}
    for path, own in file_laps.items():
        belongs, largest, before = defaultdict(list), None, {}
        for r in sorted(records[path], key=lambda r: r["timestamp"]):
            begun = [(lap["start_time_gmt"], lap["lap_number"]) for lap in own if lap["start_time_gmt"] and lap["start_time_gmt"] <= r["timestamp"]]
            number = max(begun)[1] if begun else None
            before.setdefault(number, largest or 0.0)
            largest = max(x for x in (largest, r["distance"], float("-inf")) if x is not None)
            largest = None if largest == float("-inf") else largest
            belongs[number].append((r, largest))
        for lap in own:
            inside = belongs[lap["lap_number"]]
            rates = [r["heart_rate"] for r, _ in inside if r["heart_rate"] is not None]
            covered = inside[-1][1] - before[lap["lap_number"]] if any(r["distance"] is not None for r, _ in inside) else None
            expected[path, lap["lap_number"]] = (lap["athlete_id"], lap["activity_id"], lap["start_time_gmt"], lap["distance_m"], lap["avg_hr"], len(inside),
                                                 covered, statistics.fmean(rates) if rates else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.lap_samples(spark, tables).collect()}
    assert got.keys() == expected.keys() and got
    for key, row in expected.items():
        assert got[key][:6] == row[:6] and got[key][6:] == pytest.approx(row[6:]), key


def test_samples_before_the_first_lap_and_laps_without_a_start(spark):
    lap_rows = [{"source_path": "f", "athlete_id": 1, "activity_id": 1, "lap_number": n, "start_time_gmt": None if s is None else second(s), "avg_hr": 100.0 + n}
                for n, s in ((1, 10), (2, None), (3, 20), (4, 20))]
    records = [{"athlete_id": 1, "activity_id": 1, "record_number": i, "timestamp": second(5 * i), "distance": d, "heart_rate": 100 + i}
               for i, d in enumerate([30.0, None, 50.0, 45.0, 40.0, 80.0])]
    got = laps.lap_samples(table(spark, "lap_store", lap_rows), table(spark, "sample_store", records).withColumn("source_path", F.lit("f"))).collect()
    found = {r["lap_number"]: (r["samples"], r["sample_distance_m"], r["sample_avg_hr"], r["avg_hr"]) for r in got}
    assert found == {1: (2, 20.0, 102.5, 101.0), 2: (0, None, None, 102.0), 3: (0, None, None, 103.0), 4: (2, 30.0, 104.5, 104.0)}
