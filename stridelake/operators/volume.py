"""Running volume: per-sample distance, weekly distance by speed zone, daily distance.

The weekly grid is built without any join: one aggregate per (athlete,
week) holds the five zone sums side by side, and an ``inline`` generator
turns them into five zero-filled rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.ids import activity_id_between, month_between
from stridelake.functions.periods import as_date, ntz_literal
from stridelake.functions.zones import SPEED_EDGES, ZONES, speed_kmh, speed_zone, speed_zone_label

KEY = ["athlete_id", "activity_id"]
DEFAULT_AS_OF = "2025-09-24"
LOOKBACK_DAYS = 70


def speed_zones(samples: DataFrame, edges=SPEED_EDGES) -> DataFrame:
    kmh = speed_kmh(F.col("speed"))
    return (samples.select(*KEY, "record_number", "speed", kmh.alias("speed_kmh"))
            .withColumn("speed_zone", speed_zone(F.col("speed_kmh"), edges))
            .withColumn("zone_label", speed_zone_label(F.col("speed_zone"))))


def running_activities(activities: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Keys of activities with sport exactly 'running' and a start, from ``cutoff`` on."""
    cond = (F.col("sport") == "running") & F.col("start_time_gmt").isNotNull()
    if cutoff is not None:
        cond = cond & (F.col("start_time_gmt") >= ntz_literal(cutoff))
    return activities.where(cond).select(*KEY)


def lookback_cutoff(as_of: str | dt.date) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=LOOKBACK_DAYS)


def deltas_of(samples: DataFrame, eligible: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Per-sample distance step within each eligible activity, ordered by time
    then record number: 0 for the first sample and next to a NULL distance;
    negative steps are kept. The window is partitioned by activity, which the
    join has already hash-partitioned, so it adds no shuffle. Columns of
    ``eligible`` beyond the key are carried along (per-activity parameters)."""
    started = activity_id_between(F.col("activity_id"), cutoff, None)
    if "activity_month" in samples.columns:
        started = started & month_between(F.col("activity_month"), cutoff, None)
    timed = samples.where(F.col("timestamp").isNotNull() & started)
    extra = [c for c in eligible.columns if c not in KEY]
    timed = timed.join(eligible, KEY, "inner" if extra else "left_semi")
    w = Window.partitionBy(*KEY).orderBy("timestamp", "record_number")
    step = F.col("distance") - F.lag("distance").over(w)
    return timed.select(
        *KEY, "record_number", "timestamp", "speed", *extra,
        F.coalesce(step, F.lit(0.0)).alias("distance_delta"),
        speed_kmh(F.col("speed")).alias("speed_kmh"),
        F.trunc(F.to_date("timestamp"), "week").alias("week_start"))


def distance_deltas(activities: DataFrame, samples: DataFrame,
                    as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    cutoff = lookback_cutoff(as_of)
    return deltas_of(samples, running_activities(activities, cutoff), cutoff).select(
        *KEY, "record_number", "timestamp", "distance_delta", "speed_kmh",
        speed_zone(F.col("speed_kmh")).alias("speed_zone"), "week_start")


def weekly_zone_sums(deltas: DataFrame, zone: Column) -> DataFrame:
    """Per (athlete, week): the distance in each of the five zones (NULL when
    none) and the number of samples having a speed."""
    zoned = deltas.select("athlete_id", "week_start", "distance_delta", "speed",
                          zone.alias("speed_zone"))
    return zoned.groupBy("athlete_id", "week_start").agg(
        *[F.sum(F.when(F.col("speed_zone") == i, F.col("distance_delta"))).alias(f"d{i}")
          for i in ZONES],
        F.count("speed").alias("n_speed"))


def keep_weeks(weekly: DataFrame, latest: int | None) -> DataFrame:
    """Drop athletes none of whose eligible samples has a speed; keep each
    athlete's ``latest`` weeks with data (all when None). The windows run over
    per-week rows, a group of at most one row per calendar week."""
    by_athlete = Window.partitionBy("athlete_id")
    kept = (weekly.withColumn("_speed_samples", F.sum("n_speed").over(by_athlete))
            .where(F.col("_speed_samples") > 0))
    if latest is not None:
        recent = Window.partitionBy("athlete_id").orderBy(F.col("week_start").desc())
        kept = kept.withColumn("_week_rank", F.dense_rank().over(recent)).where(F.col("_week_rank") <= latest)
    return kept


def zone_rows(weekly: DataFrame) -> DataFrame:
    """Five zero-filled rows per kept week."""
    entries = F.array(*[F.struct(F.lit(i).alias("speed_zone"),
                                 F.coalesce(F.col(f"d{i}"), F.lit(0.0)).alias("distance_m"))
                        for i in ZONES])
    return (weekly.select("athlete_id", "week_start", F.inline(entries))
            .select("athlete_id", "week_start", "speed_zone",
                    speed_zone_label(F.col("speed_zone")).alias("zone_label"),
                    "distance_m", (F.col("distance_m") / F.lit(1000.0)).alias("distance_km")))


def weekly_totals_of(weekly: DataFrame) -> DataFrame:
    km = sum((F.coalesce(F.col(f"d{i}"), F.lit(0.0)) / F.lit(1000.0) for i in ZONES), F.lit(0.0))
    return weekly.select("athlete_id", "week_start", km.alias("distance_km"))


def _weekly(activities: DataFrame, samples: DataFrame, cutoff: dt.date | None,
            latest: int | None, edges=SPEED_EDGES) -> DataFrame:
    deltas = deltas_of(samples, running_activities(activities, cutoff), cutoff)
    return keep_weeks(weekly_zone_sums(deltas, speed_zone(F.col("speed_kmh"), edges)), latest)


def weekly_zone_volume(activities: DataFrame, samples: DataFrame,
                       as_of: str | dt.date = DEFAULT_AS_OF, weeks: int = 10) -> DataFrame:
    return zone_rows(_weekly(activities, samples, lookback_cutoff(as_of), weeks))


def weekly_totals(activities: DataFrame, samples: DataFrame,
                  as_of: str | dt.date = DEFAULT_AS_OF, weeks: int = 10) -> DataFrame:
    return weekly_totals_of(_weekly(activities, samples, lookback_cutoff(as_of), weeks))


def weekly_zone_volume_history(activities: DataFrame, samples: DataFrame) -> DataFrame:
    return zone_rows(_weekly(activities, samples, None, None))


def daily_running_distance(activities: DataFrame) -> DataFrame:
    runs = activities.where((F.col("sport") == "running") & F.col("start_time_gmt").isNotNull())
    return (runs.groupBy("athlete_id", F.to_date("start_time_gmt").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 (F.sum("distance_m") / F.lit(1000.0)).alias("total_distance_km")))


def first_running_days(activities: DataFrame, days: int = 5) -> DataFrame:
    w = Window.partitionBy("athlete_id").orderBy("activity_date")
    return (daily_running_distance(activities).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= days).select("athlete_id", "activity_date", "total_distance_km"))
