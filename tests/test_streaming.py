"""Streaming jobs against their batch results: inputs land as many files in
random order, runs stop and restart, and a micro-batch is replayed."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stridelake import schemas
from stridelake.operators import activity_files as af
from stridelake.operators import load, store, volume
from stridelake.sources.tables import TrainingStore, read_table
from stridelake.streaming import ingest, stress, validation
from stridelake.streaming import volume as svolume


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def land_in_parts(df, landing: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` parquet files with rows shuffled across them;
    return the file paths, to be moved into a landing folder one by one."""
    staging = tempfile.mkdtemp(prefix="staging-")
    (df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
     .repartition(parts, F.rand(seed + 1)).write.mode("overwrite").parquet(staging))
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    os.makedirs(landing, exist_ok=True)
    return files


def move(files, landing):
    for f in files:
        os.rename(f, os.path.join(landing, os.path.basename(f)))


def drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch finished, so the next run replays it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_daily_stress_stream_restarts_and_replay(spark, sf001):
    samples = read_table(spark, sf001, "sample_store")
    activities = read_table(spark, sf001, "activity_store")
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    files = land_in_parts(samples, landing, 6, seed=3)
    move(files[:2], landing)
    stress.update_zone_counts(spark, landing, state, max_files_per_trigger=1, compact_after=1)
    assert os.path.isdir(os.path.join(state, "log_snapshots", "upto=1"))
    move(files[2:], landing)
    stress.update_zone_counts(spark, landing, state, max_files_per_trigger=1)
    drop_last_commit(os.path.join(state, "checkpoint"))
    got = stress.streaming_daily_stress(spark, landing, activities, state, max_files_per_trigger=1)
    assert _rows(got) == _rows(load.daily_stress(activities, samples))


def test_weekly_volume_stream_orders_samples_across_batches(spark, sf001):
    samples = read_table(spark, sf001, "sample_store")
    activities = read_table(spark, sf001, "activity_store")
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    files = land_in_parts(samples, landing, 5, seed=7)
    move(files[:3], landing)
    svolume.update_activity_weeks(spark, landing, state, max_files_per_trigger=2, compact_after=1)
    move(files[3:], landing)
    got = svolume.streaming_weekly_zone_volume(spark, landing, activities, state, max_files_per_trigger=1)
    assert _rows(got) == _rows(volume.weekly_zone_volume(activities, samples))


def test_weekly_volume_counts_samples_that_arrive_before_their_activity(spark, sf001):
    samples = read_table(spark, sf001, "sample_store")
    activities = read_table(spark, sf001, "activity_store")
    path, state = os.path.join(sf001, "sample_store.parquet"), tempfile.mkdtemp(prefix="state-")
    half = activities.where(F.col("activity_id") % 2 == 0)
    svolume.streaming_weekly_zone_volume(spark, path, half, state)
    got = svolume.streaming_weekly_zone_volume(spark, path, activities, state)
    assert _rows(got) == _rows(volume.weekly_zone_volume(activities, samples))


def test_ingest_waits_for_late_listing_and_repeats_an_unfinished_append(spark, sf001):
    listed = read_table(spark, sf001, "fit_files")
    messages, sleep = (os.path.join(sf001, f"{n}.parquet") for n in ("fit_messages", "sleep_files"))
    listing, state = tempfile.mkdtemp(prefix="listing-"), tempfile.mkdtemp(prefix="state-")
    target = TrainingStore(tempfile.mkdtemp(prefix="store-"), seed_dir=sf001)
    listed.limit(0).write.mode("append").parquet(listing)
    ingest.ingest_available(spark, listing, messages, sleep, target, state)
    assert target.read_appended(spark, "activity_store").count() == 0
    listed.write.mode("append").parquet(listing)
    # As if the run had stopped before it recorded what is settled.
    drop_last_commit(os.path.join(state, "activities", "checkpoint"))
    os.remove(glob.glob(os.path.join(state, "activities", "settled", "upto=*", "step=0", "_SUCCESS"))[0])
    ingest.ingest_available(spark, listing, messages, sleep, target, state)
    got = ingest.incremental_ingest(spark, listing, messages, sleep, target, state)
    batch_store = TrainingStore(tempfile.mkdtemp(prefix="store-"), seed_dir=sf001)
    picked = af.discover_activity_files(listed).select("path")
    store.append_new_activities(spark, read_table(spark, sf001, "fit_messages").join(picked, "path", "left_semi"), batch_store)
    store.append_new_sleep(spark, read_table(spark, sf001, "sleep_files"), batch_store)
    assert _rows(got) == _rows(ingest.appended_items(spark, batch_store)) and got.count() > 0


def test_a_file_that_arrives_in_parts_loses_no_sample(spark, data_root):
    """Each part is ingested by a call of its own: laps and samples are those of one batch run."""
    tables = os.path.join(data_root, "sf0.1")
    listing, sleep = (os.path.join(tables, f"{n}.parquet") for n in ("fit_files", "sleep_files"))
    messages = read_table(spark, tables, "fit_messages")
    new = read_table(spark, tables, "activity_store").select(F.col("source_path").alias("path"))
    paths = [r[0] for r in messages.join(new, "path", "left_anti").where("kind = 'session' and start_time is not null").select("path").distinct()
             .orderBy("path").limit(3).collect()]
    messages = messages.where(F.col("path").isin(paths)).cache()
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    target, whole = (TrainingStore(tempfile.mkdtemp(prefix="store-")) for _ in range(2))
    # The first file comes with its laps and session first; the second is not one before its last part; the third comes in order but once.
    last = messages.groupBy("path").agg(F.max("msg_seq").alias("_last"))
    share = F.col("msg_seq") / F.col("_last")
    part = (F.when((F.col("path") == paths[0]) & (F.col("kind") != "record"), 0).when(F.col("path") == paths[2], 1)
            .otherwise(F.least(F.floor(share * 3), F.lit(2))))
    parts = messages.join(last, "path").withColumn("_part", part).drop("_last")
    for number in range(3):
        parts.where(F.col("_part") == number).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        ingest.ingest_available(spark, listing, landing, sleep, target, state)
    ingest.ingest_available(spark, listing, landing, sleep, target, state)
    store.append_new_activities(spark, messages, whole)
    # The row of the second activity was written before its session came, and rows are never updated: only its key is compared.
    columns = {"sample_store": ["*"], "lap_store": ["*"], "activity_store": ["athlete_id", "activity_id", "source_path"]}
    for name, compared in columns.items():
        got, expected = (_rows(t.read(spark, name).drop("ingested_at").select(F.to_json(F.struct(*compared)))) for t in (target, whole))
        assert got == expected and got, name


def test_file_validation_stream_with_split_files_and_copies(spark, sf001):
    messages = read_table(spark, sf001, "fit_messages")
    # An error made up for the test, so that one file is rejected.
    broken = F.col("path") == messages.agg(F.min("path")).first()[0]
    messages = messages.withColumn("error", F.when(broken, F.lit("bad checksum")).otherwise(F.col("error")))
    copies = messages.unionByName(messages.where(F.col("kind") == "record").limit(50))
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    files = land_in_parts(copies, landing, 4, seed=11)
    move(files[:1], landing)
    validation.update_file_state(spark, landing, state, max_files_per_trigger=1, compact_after=1)
    move(files[1:], landing)
    target = TrainingStore(tempfile.mkdtemp(prefix="store-"))
    validation.streaming_file_validation(spark, landing, state, max_files_per_trigger=1, store=target)
    drop_last_commit(os.path.join(state, "checkpoint"))
    got = validation.streaming_file_validation(spark, landing, state, store=target)
    assert _rows(got) == _rows(af.validate_activity_files(messages))
    rejected = got.where("status = 'rejected'").select("path", "reason")
    assert rejected.count() > 0 and _rows(target.read(spark, "quarantine"), ["path", "reason"]) == _rows(rejected)


def test_incremental_ingest_restart_equals_one_batch_run(spark, sf001):
    fit_files = read_table(spark, sf001, "fit_files")
    messages = read_table(spark, sf001, "fit_messages")
    sleep_files = read_table(spark, sf001, "sleep_files")
    root = tempfile.mkdtemp(prefix="landing-")
    msg_dir, sleep_dir = os.path.join(root, "messages"), os.path.join(root, "sleep")
    # one landed file of messages per activity file, in landing order
    ordered = [r["path"] for r in fit_files.orderBy("landed_at", "path").collect()]
    staged = []
    for i, path in enumerate(ordered):
        out = os.path.join(root, "staging", f"{i:05d}")
        messages.where(F.col("path") == path).coalesce(1).write.parquet(out)
        staged += glob.glob(os.path.join(out, "part-*.parquet"))
    os.makedirs(msg_dir)
    sleep_parts = land_in_parts(sleep_files.orderBy("landed_at"), sleep_dir, 3, seed=5)
    target = TrainingStore(tempfile.mkdtemp(prefix="store-"), seed_dir=sf001)
    state = tempfile.mkdtemp(prefix="state-")
    fit_path = os.path.join(sf001, "fit_files.parquet")
    for k, name in enumerate(staged):
        os.rename(name, os.path.join(msg_dir, f"{k:05d}.parquet"))
        if k == len(staged) // 2:
            move(sleep_parts[:1], sleep_dir)
            ingest.ingest_available(spark, fit_path, msg_dir, sleep_dir, target, state, max_files_per_trigger=2)
    move(sleep_parts[1:], sleep_dir)
    got = ingest.incremental_ingest(spark, fit_path, msg_dir, sleep_dir, target, state, max_files_per_trigger=2)
    batch_store = TrainingStore(tempfile.mkdtemp(prefix="store-"), seed_dir=sf001)
    acts = store.append_new_activities(spark, messages.join(af.discover_activity_files(fit_files), "path",
                                                            "left_semi"), batch_store)
    nights = store.append_new_sleep(spark, sleep_files, batch_store)
    keys = sorted([("activity", r["athlete_id"], r["activity_id"]) for r in acts.collect()]
                  + [("sleep", r["athlete_id"], int(r["sleep_id"].strftime("%Y%m%d"))) for r in nights.collect()])
    assert sorted((r["source"], r["athlete_id"], r["item_key"]) for r in got.collect()) == keys
    again = ingest.incremental_ingest(spark, fit_path, msg_dir, sleep_dir, target, state)
    assert again.count() == got.count()


@pytest.mark.parametrize("streamed, batch", [("streaming_daily_stress", "daily_stress"),
                                             ("streaming_weekly_zone_volume", "weekly_zone_volume"),
                                             ("streaming_file_validation", "validate_activity_files")])
def test_streams_equal_batch_on_odd_tables(spark, data_root, streamed, batch):
    from stridelake import jobs
    tables = os.path.join(data_root, "odd")
    expected = getattr(jobs, batch)(spark, tables)
    assert _rows(getattr(jobs, streamed)(spark, tables), expected.columns) == _rows(expected)
