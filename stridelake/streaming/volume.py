"""Weekly running volume by speed zone kept current while samples arrive.

Distance steps depend on sample order, and neighbouring samples may arrive in
different micro-batches. So a micro-batch only logs which activities it
touched. Once the available input is drained, the weekly sums of just those
activities are computed from the sample files, whose id range prunes the scan.
Which activities count (sport and cut-off) is decided when the result is read,
so samples may arrive before their activity is stored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from stridelake import schemas
from stridelake.functions.zones import ZONES, speed_zone
from stridelake.operators import volume
from stridelake.sources.tables import path_exists
from stridelake.streaming.common import compact, epoch_log_sink, latest_epoch_rows, list_numbers, read_stream, run_available

KEY = ["athlete_id", "activity_id"]
TOUCHED = StructType([StructField("athlete_id", LongType()), StructField("activity_id", LongType())])
WEEKLY = StructType([StructField("athlete_id", LongType()), StructField("activity_id", LongType()),
                     StructField("week_start", DateType())]
                    + [StructField(f"d{i}", DoubleType()) for i in ZONES]
                    + [StructField("n_speed", LongType())])


def _refresh_touched(spark: SparkSession, samples_path: str, touched_dir: str, log_dir: str) -> None:
    """Write the weekly sums of all activities touched since the last refresh."""
    epochs, done = list_numbers(spark, touched_dir, "epoch="), list_numbers(spark, log_dir, "epoch=")
    done = [e for e in done if path_exists(spark, f"{log_dir}/epoch={e}/_SUCCESS")]
    new = [e for e in epochs if e > max(done, default=-1)]
    if not new:
        return
    touched = spark.read.schema(TOUCHED).parquet(*[f"{touched_dir}/epoch={e}" for e in new]).distinct()
    low, high = touched.agg(F.min("activity_id"), F.max("activity_id")).first()
    samples = spark.read.schema(schemas.SAMPLE_STORE).parquet(samples_path)
    if low is not None:
        samples = samples.where(F.col("activity_id").between(low, high))
    zoned = volume.deltas_of(samples, touched).withColumn("_z", speed_zone(F.col("speed_kmh")))
    weekly = zoned.groupBy(*KEY, "week_start").agg(
        *[F.sum(F.when(F.col("_z") == i, F.col("distance_delta"))).alias(f"d{i}") for i in ZONES],
        F.count("speed").alias("n_speed"))
    weekly.write.mode("overwrite").parquet(f"{log_dir}/epoch={new[-1]}")


def update_activity_weeks(spark: SparkSession, samples_path: str, state_dir: str,
                          max_files_per_trigger: int | None = None, compact_after: int = 20) -> None:
    touched_dir, log_dir = os.path.join(state_dir, "touched"), os.path.join(state_dir, "log")
    write = epoch_log_sink(touched_dir)
    run_available(read_stream(spark, samples_path, schemas.SAMPLE_STORE, max_files_per_trigger).select(*KEY),
                  lambda batch, epoch: write(batch.distinct(), epoch), os.path.join(state_dir, "checkpoint"), output_mode="append")
    _refresh_touched(spark, samples_path, touched_dir, log_dir)
    compact(spark, log_dir, KEY, WEEKLY, owner=True, min_new_epochs=compact_after)


def current_weekly_zone_volume(spark: SparkSession, activities: DataFrame, state_dir: str,
                               as_of: str | dt.date = volume.DEFAULT_AS_OF, weeks: int = 10) -> DataFrame:
    eligible = volume.running_activities(activities, volume.lookback_cutoff(as_of))
    per_activity = latest_epoch_rows(spark, os.path.join(state_dir, "log"), KEY, WEEKLY).join(eligible.select(*KEY), KEY, "left_semi")
    weekly = per_activity.groupBy("athlete_id", "week_start").agg(
        *[F.sum(f"d{i}").alias(f"d{i}") for i in ZONES], F.sum("n_speed").alias("n_speed"))
    return volume.zone_rows(volume.keep_weeks(weekly, weeks))


def streaming_weekly_zone_volume(spark: SparkSession, samples_path: str, activities: DataFrame, state_dir: str,
                                 as_of: str | dt.date = volume.DEFAULT_AS_OF,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    update_activity_weeks(spark, samples_path, state_dir, max_files_per_trigger)
    return current_weekly_zone_volume(spark, activities, state_dir, as_of)
