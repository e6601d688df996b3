"""Stored daily stress after ingests, sleep documents from a folder, and hostile documents (all made up)."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest

from stridelake import jobs, schemas
from stridelake.operators import load, store, upkeep
from stridelake.sources import sleep as sl
from stridelake.sources.tables import TrainingStore


def rows_of(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def report(spark, target):
    return rows_of(load.daily_stress(target.read(spark, "activity_store"), target.read(spark, "sample_store")))


@pytest.fixture
def landed(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.1")
    target = TrainingStore(root=str(tmp_path / "store"), seed_dir=tables)
    files, messages = (spark.read.schema(schemas.TABLES[t]).parquet(f"{tables}/{t}.parquet") for t in ("fit_files", "fit_messages"))
    return target, files, messages, upkeep.DailyStressTable(target)


def test_changed_days_are_returned_and_other_days_left_alone(spark, landed):
    target, files, messages, table = landed
    table.build(spark)
    before = {(r[0], r[1]): r for r in report(spark, target)}
    folders = {d: {(f, os.stat(os.path.join(table.daily_path, d, f)).st_mtime_ns) for f in os.listdir(os.path.join(table.daily_path, d))}
               for d in os.listdir(table.daily_path) if "=" in d}
    changed = upkeep.refresh_stress_after_ingest(spark, files, messages, target)
    after = {(r[0], r[1]): r for r in report(spark, target)}
    expected = [(*key, *(before.get(key, (0, 0, 0, None))[2:3]), row[2], before.get(key, (0, 0, 0, None))[3], row[3])
                for key, row in after.items() if row[2] != before.get(key, (0, 0, 0))[2]]
    assert rows_of(changed) == sorted(expected, key=str) and expected
    assert rows_of(table.read(spark)) == sorted(after.values(), key=str)
    dates = {str(e[1]) for e in expected}
    for folder, content in folders.items():
        if folder.split("=")[1] not in dates:
            assert {(f, os.stat(os.path.join(table.daily_path, folder, f)).st_mtime_ns) for f in os.listdir(os.path.join(table.daily_path, folder))} == content
    assert upkeep.refresh_stress_after_ingest(spark, files, messages, target).count() == 0
    assert rows_of(table.read(spark)) == sorted(after.values(), key=str)


def test_a_run_that_stopped_is_completed_by_the_next(spark, landed, tmp_path):
    target, files, messages, table = landed
    table.build(spark)
    store.ingest_activity_files(spark, files, messages, target)  # stopped before the update
    shutil.copytree(table.scores_path, tmp_path / "scores")
    changed = rows_of(upkeep.refresh_stress_after_ingest(spark, files, messages, target))
    assert changed and rows_of(table.read(spark)) == report(spark, target)
    table.scores_path = str(tmp_path / "scores")  # stopped after the days were written, before they were marked as counted
    assert rows_of(table.update(spark)) == changed
    assert rows_of(table.read(spark)) == report(spark, target)
    assert table.update(spark).count() == 0


def night(date, **fields):
    return json.dumps({"dailySleepDTO": {"calendarDate": date, "sleepTimeSeconds": 100}, **fields})


def test_a_folder_is_ingested_once_with_every_spelling_and_empty_files(spark, tmp_path):
    downloads = tmp_path / "my downloads [1]"
    documents = {
        "athlete_id=5/2025/sleep_2025-01-01.json": night("2025-01-01"), "athlete_id=5/sleep_2025-01-02 (1).json": night("2025-01-02"),
        "athlete_id=5/a b/sleep_[x]{y}.json": night("2025-01-03"), "athlete_id=5/sleep_%20ü+&.json": json.dumps(json.loads(night("2025-01-04")), indent=2),
        "athlete_id=5/sleep_empty 1.json": "", "athlete_id=5/sleep_cut.json": night("2025-01-05")[:-9], "sleep_nobody.json": night("2025-01-06"),
        "athlete_id=5/Sleep_no.json": night("2025-01-07"), "athlete_id=5/sleep_no.JSON": night("2025-01-08"), "athlete_id=5/x_sleep_no.json": "{}"}
    for path, body in documents.items():
        (downloads / path).parent.mkdir(parents=True, exist_ok=True)
        (downloads / path).write_text(body, encoding="utf-8")
    root = str(tmp_path / "store")
    added = jobs.ingest_sleep_folder(spark, str(downloads), store_root=root).collect()
    assert {(r["source_path"], r["athlete_id"], r["sleep_id"].day) for r in added} == {
        ("athlete_id=5/2025/sleep_2025-01-01.json", 5, 1), ("athlete_id=5/sleep_2025-01-02 (1).json", 5, 2),
        ("athlete_id=5/a b/sleep_[x]{y}.json", 5, 3), ("athlete_id=5/sleep_%20ü+&.json", 5, 4)}
    kept_back = {r["path"]: r["reason"] for r in TrainingStore(root).read(spark, "quarantine").collect()}
    assert kept_back == {"athlete_id=5/sleep_empty 1.json": "invalid_json", "athlete_id=5/sleep_cut.json": "invalid_json", "sleep_nobody.json": "no_athlete"}
    (downloads / "athlete_id=5/sleep_late.json").write_text(night("2024-12-31"), encoding="utf-8")
    again = jobs.ingest_sleep_folder(spark, str(downloads), store_root=root).collect()
    assert [(r["source_path"], r["sleep_id"]) for r in again] == [("athlete_id=5/sleep_late.json", dt.date(2024, 12, 31))]


HOSTILE = ["1e12", "-1e12", "1e400", "99999999999999999999999999999999999999999999", '"77"', '"text"', "[1, 2]", '{"a": {"b": []}}', "true", "null", "-0.0", '""']


def test_no_value_stops_the_parse_or_rejects_a_valid_document(spark):
    fields = ["sleepTimeSeconds", "deepSleepSeconds", "lightSleepSeconds", "remSleepSeconds", "awakeSleepSeconds", "avgSleepStress"]
    bodies = [f'{{"dailySleepDTO": {{"calendarDate": "2025-01-01", "{f}": {v}}}}}' for f in fields for v in HOSTILE]
    bodies += [f'{{"dailySleepDTO": {{"calendarDate": "2025-01-01", "sleepScores": {s}}}, "restingHeartRate": {v}, "avgOvernightHrv": {v}}}'
               for v in HOSTILE for s in (v, f'{{"overall": {v}}}', f'{{"overall": {{"value": {v}}}}}')]
    bodies += ['{"x": 1, "x": 2, "dailySleepDTO": {"calendarDate": "2025-01-01", "sleepTimeSeconds": 1, "sleepTimeSeconds": 2}}']
    wrong = [f'{{"dailySleepDTO": {{"calendarDate": {v}}}}}' for v in HOSTILE] + [f'{{"dailySleepDTO": {v}}}' for v in HOSTILE] + HOSTILE + ["[" * 5000, "\0", "{}x"]
    landed = [(f"sleep_{i}.json", 1, None, b) for i, b in enumerate(bodies + wrong)]
    checked = {int(r["path"][6:-5]): r for r in sl.checked_documents(spark.createDataFrame(landed, schemas.SLEEP_FILES)).collect()}
    assert len(checked) == len(landed)
    assert [bodies[i] for i in range(len(bodies)) if checked[i]["reason"]] == []
    assert all(checked[i]["reason"] for i in range(len(bodies), len(landed)))
    assert checked[len(bodies) - 1]["total_sleep_seconds"] == 2 and checked[0]["total_sleep_seconds"] is None
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") == "false"
