"""Training load from heart-rate samples: time in zones, zTRIMP and stress.

Samples are reduced to one row of zone counts per activity before anything
is joined to them, so the large sample table is only ever scanned, zoned and
partially aggregated map-side; the shuffle carries per-activity partials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions import effort
from stridelake.functions.ids import activity_id_between, month_between
from stridelake.functions.periods import as_date, ntz_literal
from stridelake.functions.zones import HR_EDGES, ZONE_WEIGHTS, ZONES, hr_zone, zone_count

KEY = ["athlete_id", "activity_id"]
DEFAULT_LO = "2025-01-01"
DEFAULT_HI = "2025-12-31"


def start_in_range(start: Column, lo: str | dt.date, hi: str | dt.date | None) -> Column:
    """The start's date lies in [lo, hi] (no upper bound when ``hi`` is None).
    Written as a range on the raw timestamp so that it reaches the Parquet
    scan as a pushed filter."""
    cond = start >= ntz_literal(as_date(lo))
    if hi is not None:
        cond = cond & (start < ntz_literal(as_date(hi) + dt.timedelta(days=1)))
    return cond


def samples_started_in(samples: DataFrame, lo: str | dt.date | None, hi: str | dt.date | None) -> DataFrame:
    """Samples of activities whose id says they started in [lo, hi]; a
    pushed-down pre-filter, exact for every activity with a stored start.
    A month-partitioned sample table is also pruned by folder."""
    lo_d, hi_d = lo and as_date(lo), hi and as_date(hi)
    cond = activity_id_between(F.col("activity_id"), lo_d, hi_d)
    if "activity_month" in samples.columns:
        cond = cond & month_between(F.col("activity_month"), lo_d, hi_d)
    return samples.where(cond)


def hr_zones(samples: DataFrame, include_lowest: bool = True,
             edges=HR_EDGES) -> DataFrame:
    """Every sample with its heart-rate zone (NULL when unzoned)."""
    return samples.select(*KEY, "record_number", "heart_rate",
                          hr_zone(F.col("heart_rate"), edges, include_lowest).alias("hr_zone"))


def zone_counts(samples: DataFrame, include_lowest: bool = True, edges=HR_EDGES) -> DataFrame:
    """Per activity with a heart-rate sample: n_hr and the samples n1..n5 per zone."""
    zoned = (samples.where(F.col("heart_rate").isNotNull())
             .select(*KEY, hr_zone(F.col("heart_rate"), edges, include_lowest).alias("z")))
    return zoned.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_hr"),
        *[F.sum(zone_count(F.col("z"), i)).alias(f"n{i}") for i in ZONES])


def ztrimp_of_counts() -> Column:
    """(1 n1 + 2 n2 + ... + 5 n5) / 60, summed in integers and divided once."""
    weighted = sum((F.col(f"n{i}") * F.lit(w) for i, w in zip(ZONES, ZONE_WEIGHTS)), F.lit(0))
    return weighted.cast("double") / F.lit(60.0)


def minutes_of_counts() -> list[Column]:
    return [(F.col(f"n{i}").cast("double") / F.lit(60.0)).alias(f"z{i}_minutes") for i in ZONES]


def stored_keys(activities: DataFrame) -> DataFrame:
    return activities.select(*KEY)


def time_in_zones(activities: DataFrame, samples: DataFrame,
                  include_lowest: bool = True) -> DataFrame:
    """Minutes per heart-rate zone of every stored activity with a heart rate."""
    counts = zone_counts(samples, include_lowest).join(stored_keys(activities), KEY, "left_semi")
    return counts.select(*KEY, *minutes_of_counts())


def ztrimp(activities: DataFrame, samples: DataFrame, include_lowest: bool = True) -> DataFrame:
    """zTRIMP and zoned sample count of every stored activity with a heart rate."""
    counts = zone_counts(samples, include_lowest).join(stored_keys(activities), KEY, "left_semi")
    zoned = sum((F.col(f"n{i}") for i in ZONES), F.lit(0)).cast("long")
    return counts.select(*KEY, zoned.alias("zoned_samples"), ztrimp_of_counts().alias("ztrimp"))


def perception_multipliers(activities: DataFrame) -> DataFrame:
    """RPE multiplier, feel adjustment and their total for every stored activity."""
    rpe, feel = F.col("workout_rpe"), F.col("workout_feel")
    return activities.select(
        *KEY, "workout_rpe", "workout_feel",
        effort.rpe_multiplier(rpe).alias("rpe_multiplier"),
        effort.feel_adjustment(feel).alias("feel_adjustment"),
        effort.total_multiplier(rpe, feel).alias("total_multiplier"))


def activity_stress(activities: DataFrame, samples: DataFrame,
                    lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI,
                    counts: DataFrame | None = None) -> DataFrame:
    """Stress of each activity started in [lo, hi] that has a heart-rate sample:
    zTRIMP (heart rate 0 unzoned) times the perceived-effort multiplier.

    ``counts`` may supply zone counts computed elsewhere (per-athlete edges,
    or a streaming state); by default they come from the default edges.
    """
    if counts is None:
        counts = zone_counts(samples_started_in(samples, lo, hi), include_lowest=False)
    in_range = activities.where(start_in_range(F.col("start_time_gmt"), lo, hi)).select(
        *KEY, F.to_date("start_time_gmt").alias("activity_date"),
        effort.total_multiplier(F.col("workout_rpe"), F.col("workout_feel")).alias("total_multiplier"))
    scored = in_range.join(counts, KEY, "inner")
    z = ztrimp_of_counts()
    return scored.select(*KEY, "activity_date", z.alias("ztrimp"), "total_multiplier",
                         (z * F.col("total_multiplier")).alias("activity_stress"))


def daily_stress_of(stress: DataFrame) -> DataFrame:
    return stress.groupBy("athlete_id", "activity_date").agg(
        F.count(F.lit(1)).alias("activities_scored"),
        F.sum("activity_stress").alias("daily_stress_score"))


def daily_stress(activities: DataFrame, samples: DataFrame,
                 lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI) -> DataFrame:
    """Per athlete and day: scored activities and the sum of their stress."""
    return daily_stress_of(activity_stress(activities, samples, lo, hi))


def weekly_load(activities: DataFrame, samples: DataFrame,
                lo: str | dt.date = DEFAULT_LO, hi: str | dt.date = DEFAULT_HI) -> DataFrame:
    """Per athlete and Monday-to-Sunday week: stress, activities and active days."""
    stress = activity_stress(activities, samples, lo, hi)
    return (stress.withColumn("week_start", F.trunc("activity_date", "week"))
            .groupBy("athlete_id", "week_start").agg(
                F.count(F.lit(1)).alias("activities_scored"),
                F.countDistinct("activity_date").alias("active_days"),
                F.sum("activity_stress").alias("weekly_stress")))


def training_monotony(daily: DataFrame) -> DataFrame:
    """Weekly monotony and strain per athlete from daily stress: over the
    week's seven days, rest days counting as 0, monotony = mean / standard
    deviation (population; NULL when the deviation is 0) and strain = weekly
    stress x monotony. Rest days add nothing to the sums, so the week is one
    aggregate over its scored days."""
    by_week = daily.groupBy("athlete_id", F.trunc("activity_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("training_days"),
        F.sum("daily_stress_score").alias("weekly_stress"),
        F.sum(F.col("daily_stress_score") * F.col("daily_stress_score")).alias("_sq"),
        F.min("daily_stress_score").alias("_least"), F.max("daily_stress_score").alias("_most"))
    mean = F.col("weekly_stress") / F.lit(7.0)
    # Equal days have no spread; rounding must not give them a tiny one.
    equal = (F.col("_least") == F.col("_most")) & ((F.col("training_days") == 7) | (F.col("_most") == 0))
    sd = F.when(equal, F.lit(0.0)).otherwise(F.sqrt(F.greatest(F.col("_sq") / F.lit(7.0) - mean * mean, F.lit(0.0))))
    monotony = F.when(sd > 0, mean / sd)
    return by_week.select("athlete_id", "week_start", "training_days", "weekly_stress",
                          mean.alias("mean_daily_stress"), sd.alias("sd_daily_stress"),
                          monotony.alias("monotony"), (F.col("weekly_stress") * monotony).alias("strain"))


def activity_load(activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Every stored activity with its zTRIMP; NULL without a heart-rate sample."""
    loads = zone_counts(samples, include_lowest=True).select(*KEY, ztrimp_of_counts().alias("ztrimp"))
    return activities.select(*KEY, "start_time_gmt", "sport", "distance_m").join(loads, KEY, "left")


def latest_activities(activities: DataFrame, k: int = 10) -> DataFrame:
    """Each athlete's k most recent activities, NULL starts last, ties by id,
    numbered by ``rank``. The rank filter lets Spark apply a partial
    per-group limit before the shuffle, so a very active account only sends
    k rows per map task."""
    w = Window.partitionBy("athlete_id").orderBy(
        F.col("start_time_gmt").desc_nulls_last(), F.col("activity_id").desc())
    return (activities.select(*KEY, "start_time_gmt", "sport", "distance_m")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def latest_activity_load(activities: DataFrame, samples: DataFrame, k: int = 10) -> DataFrame:
    latest = latest_activities(activities, k)
    return _with_counts(latest, samples).select(
        "athlete_id", "rank", "activity_id", "start_time_gmt", "sport", "distance_m",
        ztrimp_of_counts().alias("ztrimp"))


def latest_zone_minutes(activities: DataFrame, samples: DataFrame, k: int = 10) -> DataFrame:
    latest = latest_activities(activities, k)
    return _with_counts(latest, samples).select(
        "athlete_id", "rank", "activity_id", *minutes_of_counts())


def notebook_load_report(activities: DataFrame, samples: DataFrame, k: int = 10) -> DataFrame:
    """Latest k activities per athlete with zTRIMP and minutes per zone."""
    latest = latest_activities(activities, k)
    return _with_counts(latest, samples).select(
        "athlete_id", "rank", "activity_id", "start_time_gmt", "sport", "distance_m",
        ztrimp_of_counts().alias("ztrimp"), *minutes_of_counts())


def _with_counts(latest: DataFrame, samples: DataFrame) -> DataFrame:
    """Zone counts of the selected activities. Samples are counted per activity
    where they are read, so only one row per activity meets the selection."""
    return latest.join(zone_counts(samples, include_lowest=True), KEY, "left")
