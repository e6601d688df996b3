"""Runnable jobs: each reads its tables from a folder of Parquet tables
(``<tables_dir>/<name>.parquet``) and returns its result DataFrame.

Jobs that write take a ``store_root``: the folder the training store appends
to. The tables in ``tables_dir`` act as the store's earlier snapshot and are
never written. Without ``store_root`` a new folder is taken under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import activity_files as af
from stridelake.operators import (completion, distribution, efforts, erasure, forecast, laps, load, overlaps, personal, phases, quality,
                                  recovery, reports, speed_summaries, spikes, sports, store, upkeep, volume)
from stridelake.plans.dashboard import dashboard_refresh as refresh
from stridelake.session import scratch_path
from stridelake.sources import sleep as sl
from stridelake.sources.tables import TrainingStore, read_table
from stridelake.streaming import ingest, stress, validation
from stridelake.streaming import volume as svolume


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _store(spark: SparkSession, tables_dir: str, store_root: str | None) -> TrainingStore:
    return TrainingStore(root=store_root or scratch_path(spark, "store"), seed_dir=tables_dir)


# Load and stress

def hr_zones(spark, tables_dir, include_lowest=True):
    """Heart-rate zone (1-5, right-closed) of every stored sample."""
    return load.hr_zones(_t(spark, tables_dir, "sample_store"), include_lowest)


def time_in_zones(spark, tables_dir, include_lowest=True):
    """Minutes per heart-rate zone of every stored activity with a heart rate (one sample = one second)."""
    return load.time_in_zones(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                              include_lowest)


def ztrimp(spark, tables_dir, include_lowest=True):
    """Zone-weighted training load (zTRIMP) and zoned sample count of every activity with a heart rate."""
    return load.ztrimp(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                       include_lowest)


def perception_multipliers(spark, tables_dir):
    """RPE multiplier, feel adjustment and their total for every stored activity."""
    return load.perception_multipliers(_t(spark, tables_dir, "activity_store"))


def activity_stress(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Stress of each activity started in [lo, hi]: zTRIMP (0 bpm unzoned) x perceived-effort multiplier."""
    return load.activity_stress(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                                lo, hi)


def daily_stress(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Daily training stress per athlete: the day's activity stress summed, rest days absent."""
    return load.daily_stress(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                             lo, hi)


def weekly_load(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Weekly (Monday to Sunday) training stress, scored activities and active days per athlete."""
    return load.weekly_load(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                            lo, hi)


def training_monotony(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Weekly monotony (mean / sd of the week's daily stress, rest days 0) and strain per athlete."""
    return load.training_monotony(_daily(spark, tables_dir, lo, hi))


def activity_load(spark, tables_dir):
    """Every stored activity with its zTRIMP, NULL when it has no heart-rate sample."""
    return load.activity_load(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


def latest_activity_load(spark, tables_dir, k=10):
    """Each athlete's ten most recent activities with start, sport, distance and zTRIMP."""
    return load.latest_activity_load(_t(spark, tables_dir, "activity_store"),
                                     _t(spark, tables_dir, "sample_store"), k)


def latest_zone_minutes(spark, tables_dir, k=10):
    """Minutes per heart-rate zone of each athlete's ten most recent activities."""
    return load.latest_zone_minutes(_t(spark, tables_dir, "activity_store"),
                                    _t(spark, tables_dir, "sample_store"), k)


def notebook_load_report(spark, tables_dir, k=10):
    """Latest ten activities per athlete with zTRIMP and minutes per zone."""
    return load.notebook_load_report(_t(spark, tables_dir, "activity_store"),
                                     _t(spark, tables_dir, "sample_store"), k)


# Volume

def speed_zones(spark, tables_dir):
    """Speed in km/h and speed zone (1-5, left-closed) with its label for every stored sample."""
    return volume.speed_zones(_t(spark, tables_dir, "sample_store"))


def distance_deltas(spark, tables_dir, as_of=volume.DEFAULT_AS_OF):
    """Per-sample distance step of runs in the 70 days before as_of, with speed zone and week."""
    return volume.distance_deltas(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                                  as_of)


def weekly_zone_volume(spark, tables_dir, as_of=volume.DEFAULT_AS_OF):
    """Running distance per athlete, week and speed zone over the latest ten weeks with data, zero-filled."""
    return volume.weekly_zone_volume(_t(spark, tables_dir, "activity_store"),
                                     _t(spark, tables_dir, "sample_store"), as_of)


def weekly_totals(spark, tables_dir, as_of=volume.DEFAULT_AS_OF):
    """Weekly running distance across the five speed zones, latest ten weeks with data."""
    return volume.weekly_totals(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"),
                                as_of)


def weekly_zone_volume_history(spark, tables_dir):
    """Running distance per athlete, week and speed zone over the whole history, zero-filled."""
    return volume.weekly_zone_volume_history(_t(spark, tables_dir, "activity_store"),
                                             _t(spark, tables_dir, "sample_store"))


def daily_running_distance(spark, tables_dir):
    """Running distance and run count per athlete and calendar day."""
    return volume.daily_running_distance(_t(spark, tables_dir, "activity_store"))


def first_running_days(spark, tables_dir):
    """Each athlete's first five days of running distance."""
    return volume.first_running_days(_t(spark, tables_dir, "activity_store"))


# Period reports

def activities_in_period(spark, tables_dir, lo=reports.DEFAULT_LO, hi=reports.DEFAULT_HI):
    """Stored activities whose start date lies in [lo, hi], all columns."""
    return reports.activities_in_period(_t(spark, tables_dir, "activity_store"), lo, hi)


def period_kpis(spark, tables_dir, preset="this_month", as_of=reports.DEFAULT_AS_OF):
    """Kilometres, sessions and timer minutes per athlete for one period preset."""
    return reports.period_kpis(_t(spark, tables_dir, "activity_store"), preset, as_of)


def period_kpis_all_presets(spark, tables_dir, as_of=reports.DEFAULT_AS_OF):
    """Key figures per athlete for all five period presets in one pass."""
    return reports.period_kpis_all_presets(_t(spark, tables_dir, "activity_store"), as_of)


def activity_detail(spark, tables_dir, lo=reports.DEFAULT_LO, hi=reports.DEFAULT_HI):
    """The period's activity list per athlete, newest first, with the figures the report shows."""
    return reports.activity_detail(_t(spark, tables_dir, "activity_store"), lo, hi)


def report_labels(spark, tables_dir, preset="this_month", as_of=reports.DEFAULT_AS_OF):
    """Text labels of the period key figures as the report shows them."""
    return reports.report_labels(_t(spark, tables_dir, "activity_store"), preset, as_of)


# Activity files

def discover_activity_files(spark, tables_dir):
    """Landed files the activity ingest picks up: non-empty '*.fit' names not starting with '_' or '.'."""
    return af.discover_activity_files(_t(spark, tables_dir, "fit_files"))


def activity_headers(spark, tables_dir):
    """Each file's merged session header and its activity id (session start, else first lap start)."""
    return af.activity_headers(_t(spark, tables_dir, "fit_messages")).drop("_has_error")


def validate_activity_files(spark, tables_dir):
    """Accepted or rejected per decoded file, with the first reason (decode_error, no_id, repeated_timestamp)."""
    return store.ActivityBatch.of(_t(spark, tables_dir, "fit_messages"), materialize=False).verdicts


def normalize_activities(spark, tables_dir):
    """The activities row of every accepted file, before duplicate checks."""
    batch = store.ActivityBatch.of(_t(spark, tables_dir, "fit_messages"))
    return af.normalize_activities(batch.headers, batch.verdicts)


def normalize_laps(spark, tables_dir):
    """Numbered laps of accepted files, stamped with the file's activity id."""
    batch = store.ActivityBatch.of(_t(spark, tables_dir, "fit_messages"), materialize=False)
    return af.normalize_laps(batch.messages, batch.verdicts)


def normalize_records(spark, tables_dir):
    """Numbered samples of accepted files, without records that carry no kept field."""
    batch = store.ActivityBatch.of(_t(spark, tables_dir, "fit_messages"), materialize=False)
    return af.normalize_records(batch.messages, batch.verdicts)


def dedupe_activity_batch(spark, tables_dir):
    """New ('imported') or 'duplicate' for every accepted file: smallest path per unstored key wins."""
    batch = store.ActivityBatch.of(_t(spark, tables_dir, "fit_messages"))
    return af.dedupe_activity_batch(batch.verdicts, _t(spark, tables_dir, "activity_store"))


def append_new_activities(spark, tables_dir, store_root=None):
    """Append the new activities with their laps and samples to the store; returns the appended rows."""
    return store.append_new_activities(spark, _t(spark, tables_dir, "fit_messages"),
                                       _store(spark, tables_dir, store_root))


def ingest_activity_files(spark, tables_dir, store_root=None):
    """Whole activity ingest of the picked files; returns the stored activities after the run."""
    return store.ingest_activity_files(spark, _t(spark, tables_dir, "fit_files"),
                                       _t(spark, tables_dir, "fit_messages"),
                                       _store(spark, tables_dir, store_root))


def refresh_stress_after_ingest(spark, tables_dir, store_root=None):
    """Ingest landed files, update the stored daily stress and return the days that changed, before and after."""
    return upkeep.refresh_stress_after_ingest(spark, _t(spark, tables_dir, "fit_files"), _t(spark, tables_dir, "fit_messages"),
                                              _store(spark, tables_dir, store_root))


# Sleep

def ingest_sleep_folder(spark, folder, tables_dir=None, store_root=None):
    """Append the nights of a folder of downloaded sleep documents to the store; returns the nights added."""
    return store.append_new_sleep(spark, sl.read_sleep_folder(spark, folder), _store(spark, tables_dir, store_root))


def validate_sleep_files(spark, tables_dir):
    """Accepted or rejected per landed sleep document, with the reason."""
    return sl.validate_sleep_files(_t(spark, tables_dir, "sleep_files"))


def parse_sleep_files(spark, tables_dir):
    """One night row per accepted sleep document."""
    return sl.parse_sleep_files(_t(spark, tables_dir, "sleep_files"))


def append_new_sleep(spark, tables_dir, store_root=None):
    """Append the newly landed nights to the store; stored nights are never updated."""
    return store.append_new_sleep(spark, _t(spark, tables_dir, "sleep_files"),
                                  _store(spark, tables_dir, store_root))


def ingest_sleep_files(spark, tables_dir, store_root=None):
    """Whole sleep ingest; returns the stored nights after the run."""
    return store.ingest_sleep_files(spark, _t(spark, tables_dir, "sleep_files"),
                                    _store(spark, tables_dir, store_root))


def ingest_summary(spark, tables_dir):
    """Files of one ingest run over the current tables by source and outcome, all six rows."""
    return store.ingest_summary(_t(spark, tables_dir, "fit_files"), _t(spark, tables_dir, "fit_messages"),
                                _t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sleep_files"),
                                _t(spark, tables_dir, "sleep_store"))


# Checks

def late_arrivals(spark, tables_dir, late_after_hours=72.0):
    """Hours from each picked file's activity start to its landing, flagged late above a threshold."""
    headers = af.activity_headers(_t(spark, tables_dir, "fit_messages"))
    return quality.late_arrivals(_t(spark, tables_dir, "fit_files"), headers, late_after_hours)


def activity_totals_check(spark, tables_dir):
    """Session totals of each stored activity next to what its samples show."""
    return quality.activity_totals_check(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


def orphan_samples_check(spark, tables_dir):
    """Sample groups whose activity is missing from the store: a broken ingest commit."""
    return quality.orphan_samples_check(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


def sample_rate_check(spark, tables_dir):
    """Samples, timestamps and timer time per activity: how far time-in-zone counting is off."""
    return quality.sample_rate_check(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


# Recovery

def _daily(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    return load.daily_stress(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"), lo, hi)


def load_vs_recovery(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Daily training stress next to the following night's sleep and recovery measures."""
    return recovery.load_vs_recovery(_daily(spark, tables_dir, lo, hi), _t(spark, tables_dir, "sleep_store"))


def weekly_recovery(spark, tables_dir):
    """Weekly sleep time, overnight HRV, resting heart rate and sleep score means per athlete."""
    return recovery.weekly_recovery(_t(spark, tables_dir, "sleep_store"))


def weekly_load_vs_recovery(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Each athlete-week's training stress next to its sleep and recovery means."""
    return recovery.weekly_load_vs_recovery(weekly_load(spark, tables_dir, lo, hi), weekly_recovery(spark, tables_dir))


def load_recovery_correlation(spark, tables_dir):
    """Per athlete, the Pearson correlation of daily stress with the next night's HRV."""
    return recovery.load_recovery_correlation(load_vs_recovery(spark, tables_dir))


def fitness_fatigue(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Day-by-day fitness (42-day), fatigue (7-day) and form from daily stress."""
    return recovery.fitness_fatigue(_daily(spark, tables_dir, lo, hi), hi)


# Personal zones

def athlete_zones(spark, tables_dir):
    """Each athlete's heart-rate and speed zone edges, personal when valid, else the defaults."""
    return personal.athlete_zones(_t(spark, tables_dir, "athletes"))


def personal_time_in_zones(spark, tables_dir):
    """Zone minutes and zTRIMP per activity with each athlete's own heart-rate edges."""
    return personal.personal_time_in_zones(_t(spark, tables_dir, "athletes"), _t(spark, tables_dir, "activity_store"),
                                           _t(spark, tables_dir, "sample_store"))


def personal_daily_stress(spark, tables_dir, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Daily training stress with each athlete's own heart-rate edges."""
    return personal.personal_daily_stress(_t(spark, tables_dir, "athletes"), _t(spark, tables_dir, "activity_store"),
                                          _t(spark, tables_dir, "sample_store"), lo, hi)


def personal_weekly_zone_volume(spark, tables_dir, as_of=volume.DEFAULT_AS_OF):
    """Weekly running distance by speed zone with each athlete's own speed edges."""
    return personal.personal_weekly_zone_volume(_t(spark, tables_dir, "athletes"),
                                                _t(spark, tables_dir, "activity_store"),
                                                _t(spark, tables_dir, "sample_store"), as_of)


def rpe_rescaled_multipliers(spark, tables_dir):
    """Perceived-effort multipliers with RPE brought to 1-10 for watches storing it times ten."""
    return personal.rpe_rescaled_multipliers(_t(spark, tables_dir, "athletes"), _t(spark, tables_dir, "activity_store"))


# Distributions

def activity_hr_percentiles(spark, tables_dir):
    """Median and 90th-percentile heart rate of every activity, with count and maximum."""
    return distribution.activity_hr_percentiles(_t(spark, tables_dir, "activity_store"),
                                                _t(spark, tables_dir, "sample_store"))


def athlete_hr_profile(spark, tables_dir):
    """Heart-rate percentiles per athlete over all stored samples above 0 bpm."""
    return distribution.athlete_hr_profile(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


def zone_edges_from_profile(spark, tables_dir):
    """Heart-rate zone edges proposed from what each athlete reaches, next to the edges they set."""
    return distribution.zone_edges_from_profile(_t(spark, tables_dir, "athletes"), athlete_hr_profile(spark, tables_dir))


def recovery_model(spark, tables_dir, split="2025-09-01"):
    """Predicted overnight HRV of every test night from earlier nights and recent stress."""
    return forecast.recovery_model(_t(spark, tables_dir, "sleep_store"), _daily(spark, tables_dir, load.DEFAULT_LO, None),
                                   split)


def dashboard_refresh(spark, tables_dir, preset="this_month", as_of=reports.DEFAULT_AS_OF):
    """The dashboard's four views for one preset (key figures, daily stress, weekly volume, activity list) as one feed."""
    return refresh(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"), preset,
                   as_of).as_long_table()


# Streaming

def _state(spark, state_dir, label):
    return state_dir or scratch_path(spark, label)


def streaming_daily_stress(spark, tables_dir, state_dir=None, lo=load.DEFAULT_LO, hi=load.DEFAULT_HI):
    """Reads sample_store as a stream; the state folder makes later calls incremental."""
    return stress.streaming_daily_stress(spark, f"{tables_dir}/sample_store.parquet",
                                         _t(spark, tables_dir, "activity_store"),
                                         _state(spark, state_dir, "stream-stress"), lo, hi)


def streaming_weekly_zone_volume(spark, tables_dir, state_dir=None, as_of=volume.DEFAULT_AS_OF):
    """Weekly zone volume kept current as samples arrive; the state folder makes later calls incremental."""
    return svolume.streaming_weekly_zone_volume(spark, f"{tables_dir}/sample_store.parquet",
                                                _t(spark, tables_dir, "activity_store"),
                                                _state(spark, state_dir, "stream-volume"), as_of)


def streaming_file_validation(spark, tables_dir, state_dir=None, store_root=None):
    """File verdicts kept current as decoded messages arrive, in any order and split; rejected files are quarantined."""
    return validation.streaming_file_validation(spark, f"{tables_dir}/fit_messages.parquet",
                                                _state(spark, state_dir, "stream-validation"),
                                                store=_store(spark, tables_dir, store_root))


def incremental_ingest(spark, tables_dir, store_root=None, state_dir=None):
    """Stream both ingests over the landed files; returns every activity and night the store's appends added."""
    target = _store(spark, tables_dir, store_root)
    return ingest.incremental_ingest(spark, f"{tables_dir}/fit_files.parquet", f"{tables_dir}/fit_messages.parquet",
                                     f"{tables_dir}/sleep_files.parquet", target,
                                     _state(spark, state_dir, "stream-ingest"))


def lap_splits(spark, tables_dir):
    """Pace, speed and heart-rate drift from the first lap, per lap of accepted files."""
    return laps.lap_splits_of_messages(_t(spark, tables_dir, "fit_messages"))


def lap_samples(spark, tables_dir):
    """Each lap's own distance and heart rate next to those of the samples recorded during it."""
    return laps.lap_samples_of_messages(_t(spark, tables_dir, "fit_messages"))


# Within activities

def best_efforts(spark, tables_dir, targets=efforts.DISTANCES):
    """Each athlete's fastest 1, 5 and 10 km, half marathon and marathon, anywhere within a run."""
    return efforts.best_efforts(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"), targets)


def power_curve(spark, tables_dir, durations=efforts.DURATIONS):
    """Each athlete's highest mean power over 5 seconds to 60 minutes, per sport."""
    return efforts.power_curve(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"), durations)


def second_by_second_samples(spark, tables_dir, max_gap_s=10):
    """Samples filled to one row a second; longer gaps are pauses and stay empty."""
    return efforts.second_by_second_samples(_t(spark, tables_dir, "sample_store"), max_gap_s)


def heart_rate_spikes(spark, tables_dir, spikes_folder=None, min_bpm=10, factor=5):
    """Zone minutes per activity with and without sensor errors; the samples found to be errors are written to ``spikes_folder``."""
    activities, samples = _t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store")
    folder = spikes_folder or scratch_path(spark, "spikes")
    found = spikes.spike_samples(activities, samples, min_bpm, factor)
    found.write.mode("overwrite").parquet(folder)
    return spikes.zone_minutes_without_spikes(activities, samples, spark.read.schema(found.schema).parquet(folder))


def overlapping_activities(spark, tables_dir):
    """The group of recordings that overlap each activity, and the longest of each group."""
    return overlaps.overlapping_activities(_t(spark, tables_dir, "activity_store"))


# Long-term development

def recovery_baseline(spark, tables_dir, window_days=28, min_nights=7):
    """How far each night's HRV and resting heart rate depart from the athlete's recent normal, next to carried fatigue."""
    return recovery.recovery_baseline(_t(spark, tables_dir, "sleep_store"), fitness_fatigue(spark, tables_dir), window_days, min_nights)


def late_training_sleep(spark, tables_dir):
    """Sleep and HRV by the local hour at which the day's training ended, against days without training."""
    return recovery.late_training_sleep(_t(spark, tables_dir, "athletes"), _t(spark, tables_dir, "activity_store"),
                                        _t(spark, tables_dir, "sleep_store"))


def load_recovery_days(spark, tables_dir, min_nights=28):
    """How many days training weighs on each athlete's recovery."""
    return recovery.load_recovery_days(_daily(spark, tables_dir), _t(spark, tables_dir, "sleep_store"), load.DEFAULT_HI, min_nights)


def speed_at_heart_rate(spark, tables_dir):
    """Mean running speed per month in each personal heart-rate zone, with its change."""
    return personal.speed_at_heart_rate(_t(spark, tables_dir, "athletes"), _t(spark, tables_dir, "activity_store"),
                                        _t(spark, tables_dir, "sample_store"))


def speed_percentiles(spark, tables_dir, as_of=reports.DEFAULT_AS_OF, summaries_folder=None):
    """Running speed percentiles per athlete and period preset, from one small summary per run kept in ``summaries_folder``."""
    folder = summaries_folder or scratch_path(spark, "speed-summaries")
    speed_summaries.summarise_new_runs(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"), folder)
    return speed_summaries.speed_percentiles(speed_summaries.read_summaries(spark, folder), speed_summaries.preset_periods(as_of))


def training_phases(spark, tables_dir, min_weeks=3):
    """Phases of steady weekly load per athlete, with start, end and mean."""
    return phases.training_phases(weekly_load(spark, tables_dir), min_weeks)


# Care of the store

def activity_sports(spark, tables_dir):
    """The sport of every activity as its samples suggest, next to the stored one."""
    return sports.activity_sports(_t(spark, tables_dir, "activity_store"), _t(spark, tables_dir, "sample_store"))


def complete_stored_activities(spark, tables_dir, store_root=None):
    """Fill in stored activities that lack sport, start or measures; returns those that gained a value."""
    return completion.complete_stored_activities(spark, _store(spark, tables_dir, store_root))


def erase_athletes(spark, tables_dir, athlete_ids=erasure.CLOSED_ACCOUNTS, store_root=None, remaining_dir=None):
    """Write all tables to a new folder without these athletes; returns the rows erased and kept per table."""
    return erasure.erase_athletes(spark, tables_dir, athlete_ids, remaining_dir or scratch_path(spark, "remaining"), store_root)
