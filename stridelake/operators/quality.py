"""Checks on the landed files and the store: arrival delays, totals against
samples, orphaned samples and sampling rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.ids import start_of_activity_id
from stridelake.operators import activity_files as af

KEY = ["athlete_id", "activity_id"]


def late_arrivals(fit_files: DataFrame, headers: DataFrame, late_after_hours: float = 72.0) -> DataFrame:
    """Hours from each picked file's activity start to its landing; late above the threshold."""
    picked = af.discover_activity_files(fit_files).select("path", "athlete_id", "landed_at")
    ids = headers.where(F.col("activity_id").isNotNull()).select("path", "activity_id")
    start = start_of_activity_id(F.col("activity_id"))
    # Wall-clock difference of two TIMESTAMP_NTZ values, free of any session time zone.
    lag_seconds = F.expr("timestampdiff(MICROSECOND, activity_start, landed_at)") / F.lit(1_000_000.0)
    return (picked.join(ids, "path", "inner")
            .withColumn("activity_start", start)
            .withColumn("lag_hours", lag_seconds / F.lit(3600.0))
            .select("path", "athlete_id", "landed_at", "activity_id", "activity_start", "lag_hours",
                    (F.col("lag_hours") > F.lit(float(late_after_hours))).alias("late")))


def _sample_summary(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("distance").alias("sample_max_distance"),
        F.max("heart_rate").alias("sample_max_hr"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


def activity_totals_check(activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Session totals next to what the samples show, per stored activity with samples."""
    summary = _sample_summary(samples)
    return (activities.select(*KEY, "distance_m", "max_hr").join(summary, KEY, "inner")
            .select(*KEY, "samples", "distance_m", "max_hr", "sample_max_distance",
                    (F.col("distance_m") - F.col("sample_max_distance")).alias("distance_gap_m"),
                    "sample_max_hr",
                    (F.col("max_hr") - F.col("sample_max_hr")).alias("max_hr_gap")))


def orphan_samples_check(activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Activities present in the samples but missing from the stored activities."""
    return (_sample_summary(samples).join(activities.select(*KEY), KEY, "left_anti")
            .select(*KEY, "samples", "first_timestamp", "last_timestamp"))


def sample_rate_check(activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples against timer time: zone jobs count one sample as one second."""
    summary = _sample_summary(samples)
    span = F.expr("timestampdiff(SECOND, first_timestamp, last_timestamp)")
    timer = F.col("total_timer_time_s")
    return (activities.select(*KEY, "total_timer_time_s").join(summary, KEY, "inner")
            .select(*KEY, "samples", "null_timestamps", span.alias("span_seconds"), "total_timer_time_s",
                    F.when(timer > 0, F.col("samples") / timer).alias("samples_per_second"),
                    (F.col("samples") / F.lit(60.0)).alias("counted_minutes")))
