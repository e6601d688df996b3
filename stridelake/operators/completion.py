"""Completing stored activities whose watch file named no session.

Such activities lack sport, start and measures, and reports skip them. Their
samples supply most of it. What is found is appended to the store as
``activity_completions``; the store puts it in wherever an activity has no value
of its own, so no stored value ever changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.functions.ids import start_of_activity_id
from stridelake.functions.times import seconds_of
from stridelake.operators.sports import activity_sports
from stridelake.session import shared_dir
from stridelake.sources.tables import COMPLETED, TrainingStore

KEY = ["athlete_id", "activity_id"]
MAX_GAP_S = 10  # longer gaps between samples are pauses


def measures_of_samples(samples: DataFrame, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Distance, times and heart rate of each activity, from its samples alone."""
    in_time = Window.partitionBy(*KEY).orderBy("timestamp")  # NULLs come first and give no gap
    gap = seconds_of(F.col("timestamp") - F.lag("timestamp").over(in_time))
    return samples.withColumn("_gap", gap).groupBy(*KEY).agg(
        F.max("distance").alias("distance_m"),
        seconds_of(F.max("timestamp") - F.min("timestamp")).alias("total_elapsed_time_s"),
        F.when(F.count("timestamp") > 0, F.coalesce(F.sum(F.when(F.col("_gap") <= max_gap_s, F.col("_gap"))), F.lit(0.0)))
         .alias("total_timer_time_s"),
        F.avg("heart_rate").alias("avg_hr"), F.max("heart_rate").cast("double").alias("max_hr"))


def complete_stored_activities(spark: SparkSession, store: TrainingStore) -> DataFrame:
    """Fill what stored activities lack; returns each activity that gained a value, with the names of the columns filled.

    What neither the id nor the samples can supply stays NULL. A repeated run finds nothing to add.
    """
    shared_dir(spark)
    activities, samples = store.read(spark, "activity_store"), store.read(spark, "sample_store")
    lacking = activities.select(*KEY, *COMPLETED).where(" or ".join(f"{c} is null" for c in COMPLETED)).checkpoint()
    found = lacking.select(*KEY).join(measures_of_samples(samples.join(lacking.select(*KEY), KEY, "left_semi")), KEY, "left")
    found = found.withColumn("start_time_gmt", start_of_activity_id(F.col("activity_id")))
    if lacking.where("sport is null").isEmpty():
        found = found.withColumn("sport", F.lit(None).cast("string"))
    else:
        sports = activity_sports(activities, samples).select(*KEY, F.col("predicted_sport").alias("sport"))
        found = found.join(sports, KEY, "left")
    gained = {c: F.when(F.col(f"stored.{c}").isNull(), F.col(f"found.{c}")) for c in COMPLETED}
    filled = F.array_compact(F.array(*[F.when(value.isNotNull(), F.lit(c)) for c, value in gained.items()]))
    completed = (lacking.alias("stored").join(found.alias("found"), KEY)
                 .select(*KEY, *[F.coalesce(f"stored.{c}", f"found.{c}").alias(c) for c in COMPLETED], filled.alias("filled"))
                 .where(F.size("filled") > 0).checkpoint())
    if not completed.isEmpty():
        store.append(completed.select(*KEY, *[F.when(F.array_contains("filled", c), F.col(c)).alias(c) for c in COMPLETED]),
                     "activity_completions")
    return completed
