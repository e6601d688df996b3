"""Speed percentiles for any period from one small summary per run.

A summary is a mergeable quantile sketch. Samples are read once, when a run is
new; every report merges the sketches of the runs in its period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.periods import PRESETS, period_bounds
from stridelake.functions.zones import SPEED_EDGES, speed_kmh
from stridelake.operators.load import KEY
from stridelake.sources.tables import path_exists

#: Values that a sketch keeps at its finest. The rank error stays near 0.5 %, and up to so many speeds results are exact.
SKETCH_SIZE = 600
SCHEMA = "athlete_id long, activity_id long, activity_date date, n_speeds long, speeds binary"


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries of a folder, one per run; copies that an interrupted run left behind count once."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(folder).dropDuplicates(KEY)


def summarise_new_runs(activities: DataFrame, samples: DataFrame, folder: str) -> None:
    """Append a summary to ``folder`` for every running activity that has none there yet.

    Runs without any speed get an empty one, so their samples aren't read again.
    Only samples in the id range of the new runs are read.
    """
    spark = activities.sparkSession
    runs = activities.where((F.col("sport") == "running") & F.col("start_time_gmt").isNotNull()).select(
        *KEY, F.to_date("start_time_gmt").alias("activity_date"))
    new = runs.join(read_summaries(spark, folder).select(*KEY), KEY, "left_anti")
    low, high = new.agg(F.min("activity_id"), F.max("activity_id")).first()
    if low is None:
        return
    kmh = speed_kmh(F.col("speed"))
    speeds = samples.where(F.col("activity_id").between(low, high) & (F.col("speed") > 0) & (kmh < SPEED_EDGES[-1]))
    sketches = speeds.select(*KEY, kmh.alias("_kmh")).join(new, KEY, "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_speeds"), F.kll_sketch_agg_double("_kmh", F.lit(SKETCH_SIZE)).alias("speeds"))
    new.join(sketches, KEY, "left").select(*KEY, "activity_date", F.coalesce("n_speeds", F.lit(0)).cast("long").alias("n_speeds"), "speeds").write.mode(
        "append").parquet(folder)


def speed_percentiles(summaries: DataFrame, periods: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Count and percentiles of the running speeds per athlete and named period, from summaries alone."""
    day = F.col("activity_date")
    tags = F.array(*(F.struct(F.lit(name).alias("preset"), F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
                     for name, (start, end) in periods.items()))
    holding = F.filter(tags, lambda t: (day >= t["start_date"]) & (day <= t["end_date"]))
    tagged = summaries.where(F.col("n_speeds") > 0).select("athlete_id", "n_speeds", "speeds", F.inline(holding))
    merged = tagged.groupBy("athlete_id", "preset", "start_date", "end_date").agg(
        F.sum("n_speeds").alias("n_speeds"), F.kll_merge_agg_double("speeds", F.lit(SKETCH_SIZE)).alias("_all"))
    return merged.select("athlete_id", "preset", "start_date", "end_date", "n_speeds", *(
        F.kll_sketch_get_quantile_double("_all", F.lit(q / 100)).alias(f"p{q}_kmh") for q in (50, 90, 99)))


def preset_periods(as_of: str | dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    return {preset: period_bounds(preset, as_of) for preset in PRESETS}
