"""Activity-file and sleep ingest on small inputs built here (made up for the
test), including repeated decodes, re-exports, corrupt files and re-runs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stridelake import schemas
from stridelake.operators import activity_files as af
from stridelake.operators import store
from stridelake.sources import sleep as sl
from stridelake.sources.tables import TrainingStore

D = dt.datetime
NAMES = [f.name for f in schemas.FIT_MESSAGES.fields]


def msg(path, seq, kind, athlete=7, error=None, **fields):
    row = dict.fromkeys(NAMES)
    row.update(athlete_id=athlete, path=path, msg_seq=seq, kind=kind, present=sorted(fields), error=error)
    row.update(fields)
    return tuple(row[n] for n in NAMES)


def session(path, seq, start, sport="running", **extra):
    return msg(path, seq, "session", start_time=start, sport=sport, total_distance=1000.0,
               total_timer_time=300.0, unknown_193=7, unknown_192=25, **extra)


def record(path, seq, ts, hr=150, **extra):
    return msg(path, seq, "record", timestamp=ts, heart_rate=hr, distance=float(seq), **extra)


S1 = D(2025, 3, 5, 7, 8, 9)


def build_messages(spark):
    a, b = "l/7/2025/03/1_ACTIVITY.fit", "l/7/2025/03/1_ACTIVITY (1).fit"
    rows = []
    for path in (a, b):
        rows += [msg(path, 0, "file_id"), msg(path, 1, "lap", start_time=S1, total_distance=500.0),
                 record(path, 2, S1), msg(path, 3, "record"), record(path, 4, S1 + dt.timedelta(seconds=1)),
                 msg(path, 5, "lap", start_time=S1 + dt.timedelta(seconds=1)), session(path, 6, S1)]
    rows += rows[:7]  # file a decoded twice
    c = "l/7/2025/03/2_ACTIVITY.fit"
    rows += [record(c, 0, S1 + dt.timedelta(hours=3)), session(c, 1, S1 + dt.timedelta(hours=3)),
             session(c, 2, S1 + dt.timedelta(hours=4), sport="cycling")]
    d = "l/7/2025/03/3_ACTIVITY.fit"
    rows += [record(d, 0, S1 + dt.timedelta(days=1)), msg(d, None, None, error="truncated")]
    e = "l/7/2025/03/4_ACTIVITY.fit"
    rows += [msg(e, None, None, error="invalid header")]
    f = "l/7/2025/03/5_ACTIVITY.fit"
    lap_start = D(2025, 3, 5, 7, 8, 10) + dt.timedelta(days=2)
    rows += [msg(f, 0, "lap", start_time=lap_start), record(f, 1, lap_start), msg(f, 2, "lap", start_time=None)]
    g = "l/7/2025/03/6_ACTIVITY.fit"
    t = S1 + dt.timedelta(days=3)
    rows += [record(g, 0, t), record(g, 1, t), session(g, 2, t)]
    h = "l/7/2025/03/7_ACTIVITY.fit"
    rows += [record(h, 0, None)]
    i = "l/7/2025/03/8_ACTIVITY.fit"
    rows += [msg(i, 0, "lap", start_time=S1 + dt.timedelta(days=4)), session(i, 1, None)]
    return spark.createDataFrame(rows, schemas.FIT_MESSAGES)


def test_headers_and_verdicts(spark):
    msgs = build_messages(spark)
    heads = {r["path"]: r for r in af.activity_headers(msgs).collect()}
    verdicts = {r["path"]: r for r in af.validate_activity_files(msgs).collect()}
    assert heads["l/7/2025/03/1_ACTIVITY.fit"]["activity_id"] == 20250305070809
    two = heads["l/7/2025/03/2_ACTIVITY.fit"]
    assert two["sport"] == "cycling" and two["activity_id"] == 20250305110809
    lap_only = heads["l/7/2025/03/5_ACTIVITY.fit"]
    assert lap_only["activity_id"] == 20250307070810 and lap_only["id_source"] == "lap"
    null_start = heads["l/7/2025/03/8_ACTIVITY.fit"]
    assert null_start["id_source"] == "lap" and null_start["start_time"] is None
    reasons = {p.split("/")[-1]: (v["status"], v["reason"]) for p, v in verdicts.items()}
    assert reasons["1_ACTIVITY.fit"] == ("accepted", None)
    assert reasons["3_ACTIVITY.fit"] == ("rejected", "decode_error")
    assert reasons["4_ACTIVITY.fit"] == ("rejected", "decode_error")
    assert reasons["6_ACTIVITY.fit"] == ("rejected", "repeated_timestamp")
    assert reasons["7_ACTIVITY.fit"] == ("rejected", "no_id")
    assert reasons["5_ACTIVITY.fit"] == ("accepted", None)


def test_numbering_ignores_copies_and_empty_records(spark):
    msgs = build_messages(spark)
    verdicts = af.validate_activity_files(msgs)
    recs = af.normalize_records(msgs, verdicts).where(F.col("source_path") == "l/7/2025/03/1_ACTIVITY.fit")
    assert sorted(r["record_number"] for r in recs.collect()) == [1, 2]
    laps = af.normalize_laps(msgs, verdicts).where(F.col("source_path") == "l/7/2025/03/5_ACTIVITY.fit").collect()
    assert sorted(r["lap_number"] for r in laps) == [1, 2]
    assert {r["activity_id"] for r in laps} == {20250307070810}


def test_append_is_insert_if_absent_and_idempotent(spark):
    msgs = build_messages(spark)
    root = tempfile.mkdtemp(prefix="store-")
    st = TrainingStore(root)
    first = {r["source_path"]: r for r in store.append_new_activities(spark, msgs, st).collect()}
    counts = {(r["source"], r["status"]): r["files"] for r in store.run_summary(spark, st).collect()}
    assert counts == {("activity", "imported"): 4, ("activity", "duplicate"): 1, ("activity", "rejected"): 4}
    # the re-export sorts before the original (' ' < '.') and wins
    assert "l/7/2025/03/1_ACTIVITY (1).fit" in first and "l/7/2025/03/1_ACTIVITY.fit" not in first
    assert first["l/7/2025/03/5_ACTIVITY.fit"]["start_time_gmt"] is None
    assert len(first) == 4
    samples = st.read(spark, "sample_store")
    assert samples.count() == 2 + 1 + 1 + 0
    assert st.read(spark, "lap_store").count() == 2 + 2 + 1
    again = store.append_new_activities(spark, msgs, st)
    assert again.count() == 0
    assert st.read(spark, "activity_store").count() == 4
    assert st.read(spark, "sample_store").count() == samples.count()
    rejected = {r["path"].split("/")[-1] for r in st.read(spark, "quarantine").collect()}
    assert rejected == {"3_ACTIVITY.fit", "4_ACTIVITY.fit", "6_ACTIVITY.fit", "7_ACTIVITY.fit"}
    summary = {(r["source"], r["status"]): r["files"] for r in store.run_summary(spark, st).collect()}
    assert summary == {("activity", "duplicate"): 5, ("activity", "rejected"): 4}


def test_broken_commit_is_completed_without_duplicates(spark):
    msgs = build_messages(spark)
    root = tempfile.mkdtemp(prefix="store-")
    st = TrainingStore(root)
    batch = store.ActivityBatch.of(msgs)
    # a run that wrote the samples of one activity and then died before its commit
    orphan = af.normalize_records(msgs, batch.verdicts).where(F.col("source_path") == "l/7/2025/03/2_ACTIVITY.fit")
    st.append(orphan, "sample_store")
    store.append_new_activities(spark, msgs, st)
    s = st.read(spark, "sample_store").where(F.col("activity_id") == 20250305110809)
    assert s.count() == 1
    assert st.read(spark, "activity_store").where(F.col("activity_id") == 20250305110809).count() == 1


def test_ingest_keeps_stored_rows_and_skips_stored_keys(spark, sf001):
    root = tempfile.mkdtemp(prefix="store-")
    st = TrainingStore(root, seed_dir=sf001)
    before = st.read(spark, "activity_store").count()
    fit_files = spark.read.schema(schemas.FIT_FILES).parquet(os.path.join(sf001, "fit_files.parquet"))
    messages = spark.read.schema(schemas.FIT_MESSAGES).parquet(os.path.join(sf001, "fit_messages.parquet"))
    after = store.ingest_activity_files(spark, fit_files, messages, st)
    added = st.read_appended(spark, "activity_store").count()
    assert after.count() == before + added
    assert after.select("athlete_id", "activity_id").distinct().count() == after.count()
    assert store.ingest_activity_files(spark, fit_files, messages, st).count() == after.count()


# Sleep documents below are made up for the test.
GOOD = '{"dailySleepDTO": {"calendarDate": "2025-03-05", "sleepTimeSeconds": 27000, "deepSleepSeconds": 5400, ' \
       '"sleepScores": {"overall": {"value": 82}}}, "avgOvernightHrv": 61.0, "restingHeartRate": 46}'
DOCS = [
    ("l/s/7/sleep_2025-03-05.json", GOOD),
    ("l/s/7/sleep_2025-03-05 (1).json", GOOD.replace("27000", "26000")),
    ("l/s/7/sleep_2025-03-06.json", '{"dailySleepDTO": {"calendarDate": "2025-03-06"'),
    ("l/s/7/sleep_2025-03-07.json", "{}"),
    ("l/s/7/sleep_2025-03-08.json", '{"dailySleepDTO": {}}'),
    ("l/s/7/sleep_2025-03-09.json", '{"dailySleepDTO": {"sleepTimeSeconds": 1}}'),
    ("l/s/7/sleep_2025-03-10.json", '{"dailySleepDTO": {"calendarDate": "2025-03-10", "sleepScores": null}}'),
    ("l/s/7/sleep_2025-03-11.json", '[1, 2]'),
    ("l/s/7/notes.json", GOOD),
    ("l/s/7/sleep_2025-03-12.JSON", GOOD),
]


def test_sleep_validation_and_merge(spark):
    files = spark.createDataFrame([(p, 7, D(2025, 3, 12), b) for p, b in DOCS + DOCS[:1]], schemas.SLEEP_FILES)
    verdicts = {r["path"].split("/")[-1]: r["reason"] for r in sl.validate_sleep_files(files).collect()}
    assert verdicts == {
        "sleep_2025-03-05.json": None, "sleep_2025-03-05 (1).json": None,
        "sleep_2025-03-06.json": "invalid_json", "sleep_2025-03-07.json": "no_sleep_dto",
        "sleep_2025-03-08.json": "no_sleep_dto", "sleep_2025-03-09.json": "no_calendar_date",
        "sleep_2025-03-10.json": None, "sleep_2025-03-11.json": "invalid_json"}
    nights = {r["path"].split("/")[-1]: r for r in sl.parse_sleep_files(files).collect()}
    assert nights["sleep_2025-03-10.json"]["overall_score"] is None
    assert nights["sleep_2025-03-05.json"]["avg_overnight_hrv"] == 61.0
    st = TrainingStore(tempfile.mkdtemp(prefix="store-"))
    new = {r["sleep_id"]: r for r in store.append_new_sleep(spark, files, st).collect()}
    assert new[dt.date(2025, 3, 5)]["source_path"].endswith("sleep_2025-03-05 (1).json")
    assert new[dt.date(2025, 3, 5)]["total_sleep_seconds"] == 26000
    assert store.append_new_sleep(spark, files, st).count() == 0
    assert st.read(spark, "sleep_store").count() == 2


def test_create_tables_is_idempotent(spark):
    st = TrainingStore(tempfile.mkdtemp(prefix="store-"))
    st.create_tables(spark)
    for name in TrainingStore.STORE_TABLES:
        assert st.read(spark, name).count() == 0
        assert st.read(spark, name).schema == schemas.TABLES[name]
    st.append(st.read(spark, "sleep_store").limit(0), "sleep_store")
    st.create_tables(spark)
    assert st.read(spark, "activity_store").columns == [f.name for f in schemas.ACTIVITY_STORE.fields]


def test_sleep_documents_are_parsed_strictly(spark):
    night = '{"calendarDate": "2025-03-01", "sleepTimeSeconds": 27000.0}'
    # Damaged documents made up for the test.
    bodies = {"a": '{"dailySleepDTO": %s, "restingHeartRate": 48}' % night, "b": '{"dailySleepDTO": %s} trailing' % night,
              "c": '{"dailySleepDTO": %s}' % json.dumps(night), "d": "{}", "e": '{"dailySleepDTO": {}}', "f": "{}, {}", "g": ""}
    rows = [(f"landing/sleep_{k}.json", 1, None, body) for k, body in bodies.items()] * 2
    files = spark.createDataFrame(rows, "path string, athlete_id long, landed_at timestamp_ntz, body string")
    got = {r["path"][-6]: r for r in sl.checked_documents(files).collect()}
    assert {k: r["reason"] for k, r in got.items()} == {
        "a": None, "b": "invalid_json", "c": "no_sleep_dto", "d": "no_sleep_dto", "e": "no_sleep_dto", "f": "invalid_json", "g": "invalid_json"}
    assert (got["a"]["total_sleep_seconds"], got["a"]["resting_heart_rate"]) == (27000, 48)


def test_sleep_files_are_read_from_a_folder_once(spark):
    root = tempfile.mkdtemp(prefix="sleep files [1] ")
    def put(name, body):
        path = os.path.join(root, "athlete_id=7", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
    # Nights made up for the test.
    put("sleep_2025-03-01 (1).json", '{"dailySleepDTO":\n {"calendarDate": "2025-03-01",\n "sleepTimeSeconds": 100}}')
    put("sleep_2025-03-02.json", '{"dailySleepDTO": {')
    put("notes.json", "{}")
    target = TrainingStore(tempfile.mkdtemp(prefix="store-"))
    first = store.append_new_sleep(spark, sl.read_sleep_folder(spark, root), target).collect()
    assert [(r["athlete_id"], str(r["sleep_id"]), r["total_sleep_seconds"], r["source_path"]) for r in first] == [
        (7, "2025-03-01", 100, "athlete_id=7/sleep_2025-03-01 (1).json")]
    put("sleep_2025-03-03.json", '{"dailySleepDTO": {"calendarDate": "2025-03-03"}}')
    second = store.append_new_sleep(spark, sl.read_sleep_folder(spark, root), target).collect()
    assert [str(r["sleep_id"]) for r in second] == ["2025-03-03"] and target.read(spark, "sleep_store").count() == 2
    assert [r["reason"] for r in target.read(spark, "quarantine").collect()] == ["invalid_json"]
