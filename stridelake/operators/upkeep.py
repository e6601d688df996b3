"""Keeping stored daily stress up to date as activities arrive.

Two tables lie next to the activities. ``activity_scores`` holds one row per
activity that daily stress already counts; it is the record of what is done,
so activities without a row there are what an ingest added, however late they
landed and wherever an earlier run stopped. ``daily_stress`` holds the days, in
a folder for each date; an update rewrites only the dates that changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import load
from stridelake.operators.store import ingest_activity_files
from stridelake.session import shared_dir
from stridelake.sources.tables import TrainingStore, path_exists

KEY = ["athlete_id", "activity_id"]
DAY = ["athlete_id", "activity_date"]
SCORES = "athlete_id long, activity_id long, activity_date date, activity_stress double"
DAILY = "athlete_id long, activities_scored long, daily_stress_score double, activity_date date"


class DailyStressTable:
    """The stored daily stress of a training store, for activities started from ``lo`` to ``hi``."""

    def __init__(self, store: TrainingStore, lo: str = load.DEFAULT_LO, hi: str = load.DEFAULT_HI):
        self.store, self.lo, self.hi = store, lo, hi
        self.scores_path = os.path.join(store.root, "activity_scores")
        self.daily_path = os.path.join(store.root, "daily_stress")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per athlete and day, like the daily stress report."""
        return spark.read.schema(DAILY).parquet(self.daily_path).select(*DAY, "activities_scored", "daily_stress_score")

    def _scores(self, activities: DataFrame, samples: DataFrame) -> DataFrame:
        """A row for each of ``activities``; those that the report leaves out have no date and no stress."""
        stress = load.activity_stress(activities, samples, self.lo, self.hi).select(*KEY, "activity_date", "activity_stress")
        return activities.select(*KEY).join(stress, KEY, "left")

    def build(self, spark: SparkSession) -> None:
        """Write both tables from the whole store, unless a finished run did."""
        if path_exists(spark, os.path.join(self.daily_path, "_SUCCESS")):
            return
        scores = self._scores(self.store.read(spark, "activity_store"), self.store.read(spark, "sample_store", with_month=True))
        scores.write.mode("overwrite").parquet(self.scores_path)
        daily = load.daily_stress_of(spark.read.schema(SCORES).parquet(self.scores_path).where("activity_stress is not null"))
        daily.hint("rebalance", "activity_date").write.mode("overwrite").partitionBy("activity_date").parquet(self.daily_path)

    def update(self, spark: SparkSession) -> DataFrame:
        """Count activities that are stored but not counted yet; returns each changed day before and after.

        A changed day is summed anew from its scores, so a run that stopped after
        the days were written is repeated without counting anything twice. The
        scores are appended last, as the mark that an activity is counted.
        """
        shared_dir(spark)
        known = spark.read.schema(SCORES).parquet(self.scores_path)
        added = self.store.read(spark, "activity_store").join(known.select(*KEY), KEY, "left_anti").checkpoint(eager=True)
        low, high = added.agg(F.min("activity_id"), F.max("activity_id")).first()
        if low is None:
            return self._changes(known.limit(0), known.limit(0))
        samples = self.store.read(spark, "sample_store", with_month=True).where(
            F.col("activity_month").between(low // 100_000_000, high // 100_000_000) & F.col("activity_id").between(low, high))
        new = self._scores(added, samples.join(added.select(*KEY), KEY, "left_semi")).checkpoint(eager=True)
        changes = self._changes(known, new).checkpoint(eager=True)
        dates = changes.select("activity_date").distinct()
        stored = self.read(spark).join(dates, "activity_date", "left_semi").join(changes.select(*DAY), DAY, "left_anti")
        after = changes.select(*DAY, F.col("activities_after").alias("activities_scored"), F.col("stress_after").alias("daily_stress_score"))
        # Read in full before its own folders are replaced.
        rewritten = stored.select(after.columns).unionByName(after).checkpoint(eager=True)
        rewritten.hint("rebalance", "activity_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "activity_date").parquet(self.daily_path)
        new.write.mode("append").parquet(self.scores_path)
        return changes

    @staticmethod
    def _changes(known: DataFrame, new: DataFrame) -> DataFrame:
        scored = new.where(F.col("activity_stress").isNotNull())
        before = known.join(scored.select(*DAY).distinct(), DAY, "left_semi").where(F.col("activity_stress").isNotNull())
        both = before.withColumn("_new", F.lit(False)).unionByName(scored.withColumn("_new", F.lit(True)))
        return both.groupBy(*DAY).agg(
            F.count_if(~F.col("_new")).alias("activities_before"), F.count(F.lit(1)).alias("activities_after"),
            F.sum(F.when(~F.col("_new"), F.col("activity_stress"))).alias("stress_before"), F.sum("activity_stress").alias("stress_after"))


def refresh_stress_after_ingest(spark: SparkSession, fit_files: DataFrame, messages: DataFrame, store: TrainingStore,
                                lo: str = load.DEFAULT_LO, hi: str = load.DEFAULT_HI) -> DataFrame:
    """Ingest landed activity files, bring stored daily stress up to date and return the days that changed."""
    table = DailyStressTable(store, lo, hi)
    table.build(spark)
    ingest_activity_files(spark, fit_files, messages, store)
    return table.update(spark)
