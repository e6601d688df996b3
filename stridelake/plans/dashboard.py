"""The dashboard refresh for one period preset, as one set of lazy plans.

It returns the four views the training dashboard shows: key figures of the
period, daily stress of the period, weekly running volume by speed zone
(latest ten weeks, independent of the period) and the period's activity
list. ``as_long_table`` stacks them into a single feed table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.periods import period_bounds
from stridelake.operators import load, reports, volume

FEED_COLUMNS = ["section", "athlete_id", "item_date", "position", "label", "value", "activity_id", "text"]
ACTIVITY_FIGURES = ["distance_km", "timer_minutes", "total_ascent", "avg_hr", "workout_rpe", "workout_feel"]


@dataclass
class DashboardRefresh:
    preset: str
    start_date: dt.date
    end_date: dt.date
    kpis: DataFrame
    labels: DataFrame
    daily_stress: DataFrame
    weekly_volume: DataFrame
    activities: DataFrame

    def as_long_table(self) -> DataFrame:
        """One row per shown figure: section, athlete_id, item_date, position,
        label and value. An activity has a row per figure, each with its
        ``activity_id``, and rows whose ``text`` is its start and its sport."""
        kpi_cells = F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value"))
                              for n in ("total_km", "sessions", "timer_minutes")])
        kpis = self.kpis.select(F.lit("kpi").alias("section"), "athlete_id",
                                F.col("start_date").alias("item_date"), F.lit(None).cast("int").alias("position"),
                                F.inline(kpi_cells))
        stress = self.daily_stress.select(
            F.lit("daily_stress").alias("section"), "athlete_id", F.col("activity_date").alias("item_date"),
            F.col("activities_scored").cast("int").alias("position"), F.lit("daily_stress_score").alias("label"),
            F.col("daily_stress_score").alias("value"))
        weekly = self.weekly_volume.select(
            F.lit("weekly_volume").alias("section"), "athlete_id", F.col("week_start").alias("item_date"),
            F.col("speed_zone").alias("position"), F.col("zone_label").alias("label"),
            F.col("distance_km").alias("value"))
        figures = [F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
                   for n in ACTIVITY_FIGURES]
        texts = [F.struct(F.lit(n).alias("label"), F.lit(None).cast("double").alias("value"), F.col(n).cast("string").alias("text"))
                 for n in ("start_time_gmt", "sport")]
        acts = self.activities.select(
            F.lit("activity").alias("section"), "athlete_id", F.to_date("start_time_gmt").alias("item_date"),
            "position", "activity_id", F.inline(F.array(*figures, *texts)))
        feed = kpis.unionByName(stress).unionByName(weekly).unionByName(acts, allowMissingColumns=True)
        return feed.select(*FEED_COLUMNS)


def dashboard_refresh(activities: DataFrame, samples: DataFrame, preset: str = "this_month",
                      as_of: str | dt.date = reports.DEFAULT_AS_OF) -> DashboardRefresh:
    start, end = period_bounds(preset, as_of)
    kpis = reports.period_kpis(activities, preset, as_of)
    return DashboardRefresh(
        preset=preset, start_date=start, end_date=end, kpis=kpis, labels=reports.labels_of(kpis),
        daily_stress=load.daily_stress(activities, samples, start, end),
        weekly_volume=volume.weekly_zone_volume(activities, samples, as_of),
        activities=reports.activity_detail(activities, start, end))
