"""Heart-rate percentiles per activity and per athlete.

Heart rates are small integers, so each group is first reduced to a
histogram (value, count) with a partial aggregate; the percentiles are then
read from the cumulative counts. The result is exact, the shuffle carries
at most a few hundred rows per group, and a very large group (a shared
account) costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.zones import HR_EDGES
from pyspark.sql.window import Window

KEY = ["athlete_id", "activity_id"]


def percentiles_of_histogram(hist: DataFrame, group: list[str], percents: dict[str, int]) -> DataFrame:
    """For each group: n_hr, hr_max and, per output column, the value at
    position ceil(p/100 x n_hr) of the ascending values (integer arithmetic)."""
    ordered = Window.partitionBy(*group).orderBy("heart_rate").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    cum = (hist.withColumn("_cum", F.sum("n").over(ordered))
           .withColumn("_total", F.sum("n").over(whole)))
    picks = []
    for name, p in percents.items():
        position = F.floor((F.col("_total") * p + 99) / 100)
        picks.append(F.min(F.when(F.col("_cum") >= position, F.col("heart_rate"))).alias(name))
    return cum.groupBy(*group).agg(F.max("_total").alias("n_hr"), *picks, F.max("heart_rate").alias("hr_max"))


def activity_hr_percentiles(activities: DataFrame, samples: DataFrame) -> DataFrame:
    hist = (samples.where(F.col("heart_rate").isNotNull())
            .groupBy(*KEY, "heart_rate").agg(F.count(F.lit(1)).alias("n"))
            .join(activities.select(*KEY), KEY, "left_semi"))
    out = percentiles_of_histogram(hist, KEY, {"hr_p50": 50, "hr_p90": 90})
    return out.select(*KEY, "n_hr", "hr_p50", "hr_p90", "hr_max")


def zone_edges_from_profile(athletes: DataFrame, profile: DataFrame) -> DataFrame:
    """Heart-rate zone edges proposed for each athlete, next to those they set.

    The default edges are scaled so that the highest is the heart rate that the
    athlete exceeds in one sample of a hundred. There is no proposal without
    heart rates, or where two edges would fall together.
    """
    scaled = F.array(*[F.floor(F.lit(edge) * F.col("hr_p99") / HR_EDGES[-1] + 0.5).cast("int") for edge in HR_EDGES])
    ascending = F.reduce(F.sequence(F.lit(1), F.lit(len(HR_EDGES) - 1)), F.lit(True),
                         lambda ok, i: ok & (F.get("_scaled", i) > F.get("_scaled", i - 1)))
    rows = athletes.select("athlete_id", "hr_zone_edges").join(profile.select("athlete_id", "n_hr", "hr_p99"), "athlete_id", "full")
    return rows.withColumn("_scaled", scaled).select(
        "athlete_id", "n_hr", "hr_p99", F.when(F.col("hr_p99").isNotNull() & ascending, F.col("_scaled")).alias("proposed_hr_edges"),
        F.col("hr_zone_edges").alias("set_hr_edges"))


def athlete_hr_profile(activities: DataFrame, samples: DataFrame) -> DataFrame:
    per_activity = (samples.where(F.col("heart_rate") > 0)
                    .groupBy(*KEY, "heart_rate").agg(F.count(F.lit(1)).alias("n"))
                    .join(activities.select(*KEY), KEY, "left_semi"))
    hist = per_activity.groupBy("athlete_id", "heart_rate").agg(F.sum("n").alias("n"))
    out = percentiles_of_histogram(hist, ["athlete_id"], {"hr_p50": 50, "hr_p95": 95, "hr_p99": 99})
    return out.select("athlete_id", "n_hr", "hr_p50", "hr_p95", "hr_p99", "hr_max")
