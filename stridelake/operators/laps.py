"""Laps of accepted activity files: splits, and what the samples recorded during them say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.operators import activity_files as af


def lap_splits(laps: DataFrame) -> DataFrame:
    """Per lap: pace in seconds per km and speed in km/h from distance and
    timer time (NULL when either is missing or not above 0), and the drift of
    the lap's average heart rate from the file's first lap. The window is per
    file, a bounded group."""
    first = Window.partitionBy("source_path").orderBy("lap_number").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    dist, timer = F.col("distance_m"), F.col("total_timer_time_s")
    moving = (dist > 0) & (timer > 0)
    return laps.select(
        "source_path", "athlete_id", "activity_id", "lap_number", "distance_m", "total_timer_time_s",
        F.when(moving, timer / (dist / F.lit(1000.0))).alias("pace_s_per_km"),
        F.when(moving, dist / timer * F.lit(3.6)).alias("speed_kmh"),
        "avg_hr",
        (F.col("avg_hr") - F.first("avg_hr").over(first)).alias("hr_drift_bpm"))


def lap_splits_of_messages(messages: DataFrame) -> DataFrame:
    verdicts = af.validate_activity_files(messages)
    return lap_splits(af.normalize_laps(messages, verdicts))


def lap_samples(laps: DataFrame, records: DataFrame) -> DataFrame:
    """Each lap's own distance and heart rate next to those of the samples recorded during it.

    A sample belongs to the lap begun last by then. Laps and samples of a file
    are put in one order of time, where each sample takes the last lap number
    before it; no lap is compared with samples of others. The distance covered is
    counted from the largest before the lap to the largest in it, so steps back
    never make it negative; NULL when no sample of the lap has a distance.
    """
    none = {"double": F.lit(None).cast("double"), "int": F.lit(None).cast("int")}
    begun = F.when(F.col("start_time_gmt").isNotNull(), F.col("lap_number"))
    starts = laps.select("source_path", F.col("start_time_gmt").alias("_at"), F.lit(0).alias("_order"), begun.alias("_begun"),
                         "lap_number", "athlete_id", "activity_id", "distance_m", "avg_hr",
                         none["double"].alias("distance"), none["int"].alias("heart_rate"))
    timed = records.where(F.col("timestamp").isNotNull()).select(
        "source_path", F.col("timestamp").alias("_at"), F.col("record_number").alias("_order"), none["int"].alias("_begun"),
        none["int"].alias("lap_number"), "athlete_id", "activity_id", none["double"].alias("distance_m"), none["double"].alias("avg_hr"),
        "distance", "heart_rate")
    so_far = Window.partitionBy("source_path").orderBy("_at", "_order", "_begun").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    is_lap = F.col("lap_number").isNotNull()
    placed = starts.unionByName(timed).select(
        "*", F.coalesce("lap_number", F.last("_begun", ignorenulls=True).over(so_far)).alias("_lap"),
        F.max("distance").over(so_far).alias("_covered"), F.coalesce(F.max("distance").over(before), F.lit(0.0)).alias("_covered_before"))

    def own(name):
        return F.max(F.when(is_lap, F.col(name))).alias(name)

    covered = F.max(F.when(~is_lap, F.col("_covered"))) - F.min(F.when(~is_lap, F.col("_covered_before")))
    start = F.max(F.when(is_lap, F.col("_at"))).alias("start_time_gmt")
    return (placed.where(F.col("_lap").isNotNull()).groupBy("source_path", F.col("_lap").alias("lap_number"))
            .agg(F.min("athlete_id").alias("athlete_id"), F.min("activity_id").alias("activity_id"), start, own("distance_m"), own("avg_hr"),
                 F.count_if(~is_lap).alias("samples"), F.when(F.count("distance") > 0, covered).alias("sample_distance_m"),
                 F.avg("heart_rate").alias("sample_avg_hr")))


def lap_samples_of_messages(messages: DataFrame) -> DataFrame:
    verdicts = af.validate_activity_files(messages)
    return lap_samples(af.normalize_laps(messages, verdicts), af.normalize_records(messages, verdicts))
