"""Recordings of one athlete that overlap in time, such as one workout on two devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.times import micros


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """The group of overlapping recordings of every stored activity with a start.

    In order of start, an activity opens a new group when all earlier ones have
    ended. "Earlier" is settled in two levels: within a day by a running maximum,
    and across days from one row a day. So a shared account with very many
    activities is never ordered in one task.
    """
    lasts = F.when(~F.isnan("total_elapsed_time_s") & (F.col("total_elapsed_time_s") > 0), F.col("total_elapsed_time_s")).otherwise(F.lit(0.0))
    timed = activities.where(F.col("start_time_gmt").isNotNull()).select(
        "athlete_id", "activity_id", micros(F.col("start_time_gmt")).alias("_start"), lasts.alias("_lasts"),
        F.to_date("start_time_gmt").alias("_day"))
    timed = timed.withColumn("_end", F.col("_start") + F.round(F.col("_lasts") * 1_000_000).cast("long"))
    day = ["athlete_id", "_day"]
    within = Window.partitionBy(*day).orderBy("_start")
    earlier_days = Window.partitionBy("athlete_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    def from_earlier_days(rows: DataFrame, value: str, name: str) -> DataFrame:
        per_day = rows.groupBy(*day).agg(F.max(value).alias("_most"))
        return rows.join(per_day.select(*day, F.max("_most").over(earlier_days).alias(name)), day)

    timed = from_earlier_days(timed, "_end", "_ended_before")
    last_end = F.greatest("_ended_before", F.max("_end").over(within.rangeBetween(Window.unboundedPreceding, -1)))
    opened = timed.withColumn("_opens", F.when(F.coalesce(F.col("_start") >= last_end, F.lit(True)), F.col("_start")))
    opened = from_earlier_days(opened, "_opens", "_opened_before")
    # A group is known by the start that opened it.
    grouped = opened.withColumn("_group", F.coalesce(F.max("_opens").over(within), "_opened_before"))
    groups = grouped.groupBy("athlete_id", "_group").agg(
        F.min("activity_id").alias("group_id"), F.count(F.lit(1)).alias("recordings"),
        F.max(F.struct("_lasts", (-F.col("activity_id")).alias("id"))).alias("_longest"))
    return grouped.join(groups, ["athlete_id", "_group"]).select(
        "athlete_id", "activity_id", "group_id", "recordings", (F.col("activity_id") == -F.col("_longest.id")).alias("longest"))
