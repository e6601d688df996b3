"""Fastest stretches within runs, and samples filled to one a second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.times import after_seconds, seconds_of, whole_second

KEY = ["athlete_id", "activity_id"]
#: 1 km, 5 km, 10 km, half marathon and marathon, in metres.
DISTANCES = (1000.0, 5000.0, 10000.0, 21097.5, 42195.0)


def best_efforts(activities: DataFrame, samples: DataFrame, targets: Sequence[float] = DISTANCES) -> DataFrame:
    """Each athlete's fastest stretch of every target distance, anywhere within a run.

    The distance covered at a sample is the largest so far, so a step back
    changes nothing. Seen from the end of a stretch, the best start is the
    latest sample that lies at least the target behind. With an activity's
    samples in order of distance that is a running maximum of their times, a
    window frame that trails by the target; all targets share one sort.
    """
    runs = activities.where(F.col("sport") == "running").select(*KEY)
    measured = samples.where(F.col("timestamp").isNotNull() & F.col("distance").isNotNull() & ~F.isnan("distance"))
    covered = F.max(F.round(F.col("distance") * 100).cast("long")).over(Window.partitionBy(*KEY).orderBy("timestamp"))
    at = measured.select(*KEY, "timestamp", "distance").join(runs, KEY, "left_semi").select(*KEY, "timestamp", covered.alias("_covered"))
    by_distance = Window.partitionBy(*KEY).orderBy("_covered")
    starts = {f"_{i}": F.max("timestamp").over(by_distance.rangeBetween(Window.unboundedPreceding, -round(target * 100)))
              for i, target in enumerate(targets)}
    stretches = at.select(*KEY, "timestamp", *(start.alias(name) for name, start in starts.items()))
    fastest = stretches.groupBy("athlete_id").agg(*(
        F.min(F.when(F.col(name).isNotNull(), F.struct((F.col("timestamp") - F.col(name)).alias("took"), "activity_id",
                                                       F.col(name).alias("started_at")))).alias(name) for name in starts))
    rows = F.array(*(F.struct(F.lit(float(target)).alias("target_m"), F.col(name).alias("best")) for name, target in zip(starts, targets)))
    return (fastest.select("athlete_id", F.inline(rows)).where(F.col("best").isNotNull())
            .select("athlete_id", "target_m", seconds_of(F.col("best.took")).alias("seconds"), "best.activity_id", "best.started_at"))


#: Seconds that a power curve is measured over.
DURATIONS = (5, 60, 300, 1200, 3600)


def power_curve(activities: DataFrame, samples: DataFrame, durations: Sequence[int] = DURATIONS, max_gap_s: int = 10) -> DataFrame:
    """Each athlete's highest mean power over every duration, per sport, anywhere within an activity.

    Works on samples filled to one a second. Seconds with power that follow each
    other form a run, and a stretch lies within one run, so it never spans a
    pause or a dropout. Within a run the power of a stretch is the difference of
    two running sums, whatever its length.
    """
    sports = activities.where(F.col("sport").isNotNull()).select(*KEY, "sport")
    powered = second_by_second_samples(samples.join(sports, KEY, "left_semi"), max_gap_s).where(F.col("power").isNotNull())
    in_time = Window.partitionBy(*KEY).orderBy("second")
    number = seconds_of(F.col("second") - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long") - F.row_number().over(in_time)
    run = Window.partitionBy(*KEY, "_run").orderBy("second")
    summed = powered.select(*KEY, "second", "power", number.alias("_run")).select(
        *KEY, "second", F.row_number().over(run).alias("_n"), F.sum("power").over(run.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"), "_run")
    before = {d: F.coalesce(F.lag("_sum", d).over(run), F.lit(0)) for d in durations}
    stretches = summed.select(*KEY, "second", "_n", *((before[d] - F.col("_sum")).alias(f"_{d}") for d in durations))
    # The negative sum comes first, so the least is the most power, then the smallest id and the earliest start.
    per_activity = stretches.groupBy(*KEY).agg(*(
        F.min(F.when(F.col("_n") >= d, F.struct(F.col(f"_{d}").alias("less"), "activity_id", F.col("second").alias("last")))).alias(f"_{d}")
        for d in durations))
    best = per_activity.join(sports, KEY).groupBy("athlete_id", "sport").agg(*(F.min(f"_{d}").alias(f"_{d}") for d in durations))
    rows = F.array(*(F.struct(F.lit(d).alias("duration_s"), F.col(f"_{d}").alias("best")) for d in durations))
    return best.select("athlete_id", "sport", F.inline(rows)).where(F.col("best").isNotNull()).select(
        "athlete_id", "sport", "duration_s", (-F.col("best.less") / F.col("duration_s")).alias("avg_power"), "best.activity_id",
        after_seconds(F.col("best.last"), F.lit(1) - F.col("duration_s")).alias("started_at"))


SAMPLE_VALUES = ("record_number", "heart_rate", "cadence", "power", "distance", "speed", "altitude")


def second_by_second_samples(samples: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Samples filled to one row a second, so that counting rows measures time.

    The last sample of a second stands for it and for the seconds up to the next
    sample, if that follows within ``max_gap_s`` seconds; longer gaps are pauses
    and stay empty. Values are copied, not interpolated; ``measured`` marks a
    sample's own second. Each sample looks only at the one after it, in a window
    over its activity.
    """
    in_time = Window.partitionBy(*KEY).orderBy("timestamp", "record_number")
    timed = samples.where(F.col("timestamp").isNotNull()).select(
        *KEY, *SAMPLE_VALUES, whole_second(F.col("timestamp")).alias("second"), whole_second(F.lead("timestamp").over(in_time)).alias("_next"))
    gap = seconds_of(F.col("_next") - F.col("second")).cast("int")
    filled = F.when(gap <= F.lit(max_gap_s), gap).otherwise(F.lit(1))
    return (timed.where(F.col("_next").isNull() | (F.col("_next") != F.col("second")))
            .select(*KEY, "second", *SAMPLE_VALUES, F.explode(F.sequence(F.lit(0), filled - 1)).alias("_after"))
            .select(*KEY, after_seconds(F.col("second"), F.col("_after")).alias("second"), (F.col("_after") == 0).alias("measured"), *SAMPLE_VALUES))
