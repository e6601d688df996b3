"""Per-athlete zone edges held as data, and the load and volume jobs that use them.

An athlete's edges replace the defaults when the athlete set exactly six
non-NULL, strictly ascending values. Edges are joined per athlete; the
athletes table is one row per account, so Spark broadcasts it when its
scanned size is under the broadcast threshold and otherwise joins by
shuffle, with adaptive execution splitting a skewed account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions import effort
from stridelake.functions.zones import HR_EDGES, SPEED_EDGES, ZONES, hr_zone, speed_kmh, speed_zone, zone_count
from stridelake.operators import load, volume

KEY = ["athlete_id", "activity_id"]


def _valid(edges: Column) -> Column:
    ascending = F.forall(F.sequence(F.lit(2), F.lit(6)),
                         lambda i: F.element_at(edges, i) > F.element_at(edges, i - 1))
    return F.coalesce(edges.isNotNull() & (F.size(edges) == 6)
                      & ~F.exists(edges, lambda x: x.isNull()) & ascending, F.lit(False))


def _edges(edges: Column, defaults) -> Column:
    """Six edges as DOUBLE: the athlete's when valid, else the defaults."""
    fallback = F.array(*[F.lit(float(x)) for x in defaults])
    return F.when(_valid(edges), F.transform(edges, lambda x: x.cast("double"))).otherwise(fallback)


def athlete_edges(athletes: DataFrame) -> DataFrame:
    """One row per athlete: hr and speed edges as arrays and whether each is personal."""
    return athletes.select(
        "athlete_id",
        _edges(F.col("hr_zone_edges"), HR_EDGES).alias("hr_edges"),
        _valid(F.col("hr_zone_edges")).alias("hr_personal"),
        _edges(F.col("speed_zone_edges_kmh"), SPEED_EDGES).alias("speed_edges"),
        _valid(F.col("speed_zone_edges_kmh")).alias("speed_personal"))


def athlete_zones(athletes: DataFrame) -> DataFrame:
    """Ten rows per athlete: (zone_kind, zone) with its lower and upper edge."""
    e = athlete_edges(athletes)
    rows = []
    for kind in ("hr", "speed"):
        for z in ZONES:
            rows.append(F.struct(F.lit(kind).alias("zone_kind"), F.lit(z).alias("zone"),
                                 F.element_at(F.col(f"{kind}_edges"), z).alias("lower_edge"),
                                 F.element_at(F.col(f"{kind}_edges"), z + 1).alias("upper_edge"),
                                 F.col(f"{kind}_personal").alias("personal")))
    return e.select("athlete_id", F.inline(F.array(*rows)))


def _edge_cols(kind: str) -> list[Column]:
    return [F.element_at(F.col(f"{kind}_edges"), i + 1) for i in range(6)]


def _with_edges(df: DataFrame, athletes: DataFrame, kind: str, defaults) -> DataFrame:
    """Attach an athlete's edges (defaults for an unknown athlete). Used on
    activity-level rows, so no sample-level join is keyed by athlete alone."""
    e = athlete_edges(athletes).select("athlete_id", f"{kind}_edges", f"{kind}_personal")
    fallback = F.array(*[F.lit(float(x)) for x in defaults])
    return (df.join(e, "athlete_id", "left")
            .withColumn(f"{kind}_edges", F.coalesce(F.col(f"{kind}_edges"), fallback))
            .withColumn(f"{kind}_personal", F.coalesce(F.col(f"{kind}_personal"), F.lit(False))))


def personal_zone_counts(athletes: DataFrame, activities: DataFrame, samples: DataFrame,
                         include_lowest: bool) -> DataFrame:
    """Per stored activity: n_hr, n1..n5 with the athlete's own edges, and ``personal``.

    Samples are first reduced to a heart-rate histogram per activity (a few
    hundred rows at most); the edges are attached to the activities, and the
    histogram joins them on the activity key.
    """
    hist = (samples.where(F.col("heart_rate").isNotNull())
            .groupBy(*KEY, "heart_rate").agg(F.count(F.lit(1)).alias("n")))
    edged = _with_edges(activities.select(*KEY), athletes, "hr", HR_EDGES)
    zoned = hist.join(edged, KEY, "inner")
    z = hr_zone(F.col("heart_rate"), _edge_cols("hr"), include_lowest)
    return (zoned.withColumn("_z", z).groupBy(*KEY, F.col("hr_personal").alias("personal")).agg(
        F.sum("n").alias("n_hr"),
        *[F.sum(zone_count(F.col("_z"), i) * F.col("n")).alias(f"n{i}") for i in ZONES]))


def personal_time_in_zones(athletes: DataFrame, activities: DataFrame, samples: DataFrame) -> DataFrame:
    counts = personal_zone_counts(athletes, activities, samples, include_lowest=True)
    return counts.select(*KEY, "personal", *load.minutes_of_counts(), load.ztrimp_of_counts().alias("ztrimp"))


def personal_daily_stress(athletes: DataFrame, activities: DataFrame, samples: DataFrame,
                          lo: str | dt.date = load.DEFAULT_LO, hi: str | dt.date = load.DEFAULT_HI) -> DataFrame:
    in_range = activities.where(load.start_in_range(F.col("start_time_gmt"), lo, hi))
    counts = personal_zone_counts(athletes, in_range, load.samples_started_in(samples, lo, hi), include_lowest=False)
    return load.daily_stress_of(load.activity_stress(activities, samples, lo, hi, counts=counts))


def personal_weekly_zone_volume(athletes: DataFrame, activities: DataFrame, samples: DataFrame,
                                as_of: str | dt.date = volume.DEFAULT_AS_OF, weeks: int = 10) -> DataFrame:
    cutoff = volume.lookback_cutoff(as_of)
    eligible = _with_edges(volume.running_activities(activities, cutoff), athletes, "speed", SPEED_EDGES)
    deltas = volume.deltas_of(samples, eligible, cutoff)
    zone = speed_zone(F.col("speed_kmh"), _edge_cols("speed"))
    return volume.zone_rows(volume.keep_weeks(volume.weekly_zone_sums(deltas, zone), weeks))


def speed_at_heart_rate(athletes: DataFrame, activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean running speed per month in each personal heart-rate zone, and its change since the last month with data.

    Samples are first summed per activity and heart rate, a few hundred rows an
    activity at most; edges and months are attached to those.
    """
    kmh = speed_kmh(F.col("speed"))
    sums = (samples.where((F.col("heart_rate") > 0) & (F.col("speed") > 0) & (kmh < SPEED_EDGES[-1]))
            .groupBy(*KEY, "heart_rate").agg(F.count(F.lit(1)).alias("_n"), F.sum(kmh).alias("_kmh")))
    runs = activities.where((F.col("sport") == "running") & F.col("start_time_gmt").isNotNull()).select(
        *KEY, F.trunc(F.to_date("start_time_gmt"), "month").alias("month"))
    zoned = sums.join(_with_edges(runs, athletes, "hr", HR_EDGES), KEY).withColumn("hr_zone", hr_zone(F.col("heart_rate"), _edge_cols("hr")))
    monthly = (zoned.where(F.col("hr_zone").isNotNull()).groupBy("athlete_id", "month", "hr_zone")
               .agg(F.sum("_n").alias("samples"), (F.sum("_kmh") / F.sum("_n")).alias("avg_speed_kmh")))
    earlier = Window.partitionBy("athlete_id", "hr_zone").orderBy("month")
    return monthly.select("*", (F.col("avg_speed_kmh") - F.lag("avg_speed_kmh").over(earlier)).alias("change_kmh"))


def rpe_rescaled_multipliers(athletes: DataFrame, activities: DataFrame) -> DataFrame:
    """Multipliers with RPE brought to 1-10 where the watch stores it times ten."""
    scales = athletes.select("athlete_id", "rpe_scale")
    rpe = F.col("workout_rpe")
    value = F.when(F.col("rpe_scale") == 10, rpe / F.lit(10.0)).otherwise(rpe.cast("double"))
    return (activities.select(*KEY, "workout_rpe", "workout_feel").join(scales, "athlete_id", "left")
            .withColumn("rpe_value", value)
            .select(*KEY, "rpe_scale", "rpe_value",
                    effort.rpe_multiplier(F.col("rpe_value")).alias("rpe_multiplier"),
                    effort.feel_adjustment(F.col("workout_feel")).alias("feel_adjustment"),
                    effort.total_multiplier(F.col("rpe_value"), F.col("workout_feel")).alias("total_multiplier")))
