"""Daily training stress kept current while samples arrive as a stream.

State is one row of zone counts per activity, held by Spark's state store
and checkpointed; counts are sums, so the order and split of arriving
samples do not matter. Activities are joined only at read-out, so a sample
that arrives late still counts towards its activity's day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from stridelake import schemas
from stridelake.functions.zones import ZONES
from stridelake.operators import load
from stridelake.streaming.common import compact, epoch_log_sink, latest_per_key, read_stream, run_available

COUNTS = StructType([StructField(n, LongType(), True)
                     for n in ["athlete_id", "activity_id", "n_hr"] + [f"n{i}" for i in ZONES]])


def update_zone_counts(spark: SparkSession, samples_path: str, state_dir: str,
                       max_files_per_trigger: int | None = None, compact_after: int = 20) -> None:
    """Fold all newly arrived sample files into the per-activity zone counts;
    compact the output log once ``compact_after`` epochs have accumulated."""
    stream = read_stream(spark, samples_path, schemas.SAMPLE_STORE, max_files_per_trigger)
    counts = load.zone_counts(stream, include_lowest=False)
    log_dir = os.path.join(state_dir, "log")
    run_available(counts, epoch_log_sink(log_dir), os.path.join(state_dir, "checkpoint"))
    compact(spark, log_dir, ["athlete_id", "activity_id"], COUNTS, min_new_epochs=compact_after)


def current_daily_stress(spark: SparkSession, activities: DataFrame, state_dir: str,
                         lo: str | dt.date = load.DEFAULT_LO, hi: str | dt.date = load.DEFAULT_HI) -> DataFrame:
    counts = latest_per_key(spark, os.path.join(state_dir, "log"), ["athlete_id", "activity_id"], COUNTS)
    return load.daily_stress_of(load.activity_stress(activities, None, lo, hi, counts=counts))


def streaming_daily_stress(spark: SparkSession, samples_path: str, activities: DataFrame, state_dir: str,
                           lo: str | dt.date = load.DEFAULT_LO, hi: str | dt.date = load.DEFAULT_HI,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    update_zone_counts(spark, samples_path, state_dir, max_files_per_trigger)
    return current_daily_stress(spark, activities, state_dir, lo, hi)
