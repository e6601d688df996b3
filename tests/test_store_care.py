"""Sports told from samples, completed activities and erased athletes (small tables are made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stridelake import jobs, schemas
from stridelake.operators import completion, sports
from stridelake.sources.tables import COMPLETED, TrainingStore

START = dt.datetime(2025, 5, 1, 8)
RUN, RIDE, BARE = 20250501080000, 20250502080000, 20250503080000


def activities_of(spark, rows):
    """Activities of athlete 1 from (activity_id, values by column)."""
    names = [f.name for f in schemas.ACTIVITY_STORE.fields]
    return spark.createDataFrame([tuple({"athlete_id": 1, "activity_id": i, **values}.get(n) for n in names) for i, values in rows],
                                 schemas.ACTIVITY_STORE)


def samples_of(spark, rows):
    """Samples of athlete 1 from (activity_id, second or None, heart rate, distance)."""
    return spark.createDataFrame(
        [(1, i, None if at is None else START + dt.timedelta(seconds=at), n, hr, None, None, distance, 3.0, None)
         for n, (i, at, hr, distance) in enumerate(rows, 1)], schemas.SAMPLE_STORE)


def predictions(df):
    return {(r.athlete_id, r.activity_id): r.predicted_sport for r in df.collect()}


def test_sports_are_told_from_samples(spark, data_root):
    found = jobs.activity_sports(spark, os.path.join(data_root, "sf0.1")).where("sport is not null")
    share, n = found.agg(F.avg((F.col("sport") == F.col("predicted_sport")).cast("int")), F.count("*")).first()
    assert n >= 100 and share >= 0.9


def test_a_sport_takes_no_part_in_its_own_prediction(spark, sf001):
    activities, samples = (spark.read.schema(schemas.TABLES[t]).parquet(f"{sf001}/{t}.parquet") for t in ("activity_store", "sample_store"))
    before = predictions(sports.activity_sports(activities, samples))
    for key in sorted(before)[:2]:
        own = (F.col("athlete_id") == key[0]) & (F.col("activity_id") == key[1])
        for other in ("rowing", None):
            changed = activities.withColumn("sport", F.when(own, F.lit(other)).otherwise(F.col("sport")))
            assert predictions(sports.activity_sports(changed, samples))[key] == before[key]


@pytest.mark.parametrize("stored, expected", [
    ([None, None], [None, None]),
    (["running", None], [None, "running"]),
    (["running", "cycling"], ["cycling", "running"]),
])
def test_few_named_sports(spark, stored, expected):
    activities = activities_of(spark, [(RUN, {"sport": stored[0]}), (RIDE, {"sport": stored[1]})])
    samples = samples_of(spark, [(RUN, 0, 150, 0.0), (RIDE, 0, 120, 0.0)])
    found = predictions(sports.activity_sports(activities, samples))
    assert [found[1, RUN], found[1, RIDE]] == expected


def test_activities_are_completed_once(spark, tmp_path):
    store = TrainingStore(str(tmp_path / "store"))
    whole = {"sport": "running", "start_time_gmt": START, "distance_m": 5.0, "total_elapsed_time_s": 6.0, "total_timer_time_s": 7.0,
             "avg_hr": 8.0, "max_hr": 9.0}
    store.append(activities_of(spark, [(RUN, whole), (RIDE, {"distance_m": 1.0, "calories": 2.0}), (BARE, {})]), "activity_store")
    store.append(samples_of(spark, [(RUN, 0, 150, 0.0), (RUN, 1, 150, 3.0), (RIDE, 30, 140, 90.0), (RIDE, 0, None, 0.0), (RIDE, 10, 100, 95.0),
                                    (RIDE, None, 120, None), (RIDE, 32, None, None)]), "sample_store")
    found = {r.activity_id: r for r in completion.complete_stored_activities(spark, store).collect()}
    assert found.keys() == {RIDE, BARE}
    assert found[RIDE][2:] == ("running", dt.datetime(2025, 5, 2, 8), 1.0, 32.0, 12.0, 120.0, 140.0, [c for c in COMPLETED if c != "distance_m"])
    assert found[BARE][2:] == (None, dt.datetime(2025, 5, 3, 8), None, None, None, None, None, ["start_time_gmt"])
    stored = {r.activity_id: r for r in store.read(spark, "activity_store").collect()}
    assert len(stored) == 3 and {c: stored[RUN][c] for c in COMPLETED} == whole
    assert all(stored[i][c] == found[i][c] for i in found for c in COMPLETED) and stored[RIDE].calories == 2.0
    assert completion.complete_stored_activities(spark, store).count() == 0


def test_erased_athletes_do_not_come_back(spark, sf001, tmp_path):
    ids = [r[0] for r in spark.read.parquet(f"{sf001}/fit_files.parquet").select("athlete_id").distinct().orderBy("athlete_id").limit(2).collect()]
    old_store, left = str(tmp_path / "store"), str(tmp_path / "left")
    jobs.ingest_activity_files(spark, sf001, store_root=old_store)
    counted = {r.table_name: r for r in jobs.erase_athletes(spark, sf001, ids, old_store, left).collect()}
    assert len(counted) == 7 and counted["fit_files"].rows_erased > 0
    for table in os.listdir(left):
        rows = spark.read.parquet(os.path.join(left, table))
        assert rows.where(F.col("athlete_id").isin(ids)).isEmpty()
        if table.removesuffix(".parquet") in counted:
            assert rows.count() == counted[table.removesuffix(".parquet")].rows_kept
    assert not spark.read.parquet(f"{left}/lap_store.parquet").isEmpty()
    assert jobs.ingest_activity_files(spark, left).where(F.col("athlete_id").isin(ids)).isEmpty()
    assert jobs.ingest_sleep_files(spark, left).where(F.col("athlete_id").isin(ids)).isEmpty()
    again = jobs.erase_athletes(spark, left, ids).collect()
    assert [r.rows_erased for r in again] == [0] * 7 and {r.table_name: r.rows_kept for r in again} == {n: r.rows_kept for n, r in counted.items()}
