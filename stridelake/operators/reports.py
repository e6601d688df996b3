"""Period reports: activities in a date range, key figures, labels and the activity list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake import schemas
from stridelake.functions.periods import PRESETS, period_bounds
from stridelake.operators.load import start_in_range

DEFAULT_AS_OF = "2025-09-24"
DEFAULT_LO = "2025-09-01"
DEFAULT_HI = "2025-09-30"
ACTIVITY_STORE_COLUMNS = [f.name for f in schemas.ACTIVITY_STORE.fields]


def activities_in_period(activities: DataFrame, lo: str | dt.date = DEFAULT_LO,
                         hi: str | dt.date = DEFAULT_HI) -> DataFrame:
    return activities.where(start_in_range(F.col("start_time_gmt"), lo, hi)).select(*ACTIVITY_STORE_COLUMNS)


def _kpi_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("distance_m") / F.lit(1000.0), F.lit(0.0)).alias("total_km"),
            F.coalesce(F.sum("total_timer_time_s") / F.lit(60.0), F.lit(0.0)).alias("timer_minutes")]


def period_kpis(activities: DataFrame, preset: str = "this_month",
                as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    start, end = period_bounds(preset, as_of)
    return (activities_in_period(activities, start, end).groupBy("athlete_id").agg(*_kpi_aggregates())
            .select("athlete_id", F.lit(preset).alias("preset"), F.lit(start).alias("start_date"),
                    F.lit(end).alias("end_date"), "sessions", "total_km", "timer_minutes"))


def period_kpis_all_presets(activities: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                            presets: tuple[str, ...] = PRESETS) -> DataFrame:
    """All presets in one pass: each activity is tagged, by a generator, with
    the presets whose period holds its date, then grouped once."""
    bounds = {p: period_bounds(p, as_of) for p in presets}
    lo = min(s for s, _ in bounds.values())
    hi = max(e for _, e in bounds.values())
    day = F.to_date("start_time_gmt")
    tags = F.array(*[F.struct(F.lit(p).alias("preset"), F.lit(s).alias("start_date"),
                              F.lit(e).alias("end_date")) for p, (s, e) in bounds.items()])
    holding = F.filter(tags, lambda t: (day >= t["start_date"]) & (day <= t["end_date"]))
    tagged = (activities.where(start_in_range(F.col("start_time_gmt"), lo, hi))
              .select("athlete_id", "distance_m", "total_timer_time_s", F.explode(holding).alias("p")))
    return (tagged.groupBy("athlete_id", F.col("p.preset").alias("preset"),
                           F.col("p.start_date").alias("start_date"), F.col("p.end_date").alias("end_date"))
            .agg(*_kpi_aggregates()))


def newest_first_positions(df: DataFrame) -> DataFrame:
    """``position`` of each row within its athlete, by start descending, ties
    by activity id descending, without ranking an athlete in one task.

    Rows are bucketed by start hour: each bucket is ranked on its own, and a
    bucket's offset is the number of the athlete's rows in later buckets,
    from a running sum over per-hour counts. Every window then holds at most
    one hour of one athlete's activities, or one row per hour of the period.
    """
    hour = F.date_trunc("hour", F.col("start_time_gmt"))
    bucketed = df.withColumn("_hour", hour)
    later = (Window.partitionBy("athlete_id").orderBy(F.col("_hour").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (bucketed.groupBy("athlete_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(later), F.lit(0))).drop("_n"))
    within = Window.partitionBy("athlete_id", "_hour").orderBy(
        F.col("start_time_gmt").desc(), F.col("activity_id").desc())
    return (bucketed.withColumn("_r", F.row_number().over(within))
            .join(offsets, ["athlete_id", "_hour"], "inner")
            .withColumn("position", (F.col("_offset") + F.col("_r")).cast("int"))
            .drop("_hour", "_r", "_offset"))


def activity_detail(activities: DataFrame, lo: str | dt.date = DEFAULT_LO,
                    hi: str | dt.date = DEFAULT_HI) -> DataFrame:
    """The period's activity list, newest first per athlete."""
    return (newest_first_positions(activities_in_period(activities, lo, hi))
            .select("athlete_id", "activity_id", "position",
                    "start_time_gmt", "sport",
                    (F.col("distance_m") / F.lit(1000.0)).alias("distance_km"),
                    (F.col("total_timer_time_s") / F.lit(60.0)).alias("timer_minutes"),
                    "total_ascent", "avg_hr", "workout_rpe", "workout_feel"))


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Plain decimal text of a double, rounded half-to-even on its exact
    binary value (Java's DecimalFormat), without digit grouping."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def labels_of(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "athlete_id",
        F.concat(fixed_decimals(F.col("total_km"), 2), F.lit(" km")).alias("distance_label"),
        F.concat(fixed_decimals(F.col("timer_minutes"), 0), F.lit(" min")).alias("time_label"),
        F.col("sessions").cast("string").alias("sessions_label"),
        F.concat(F.date_format("start_date", "dd/MM/yyyy"), F.lit(" au "),
                 F.date_format("end_date", "dd/MM/yyyy")).alias("period_label"))


def report_labels(activities: DataFrame, preset: str = "this_month",
                  as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return labels_of(period_kpis(activities, preset, as_of))
