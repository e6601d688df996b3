"""Next-night HRV forecast from earlier nights and recent training stress.

Features of a night use only data dated before it: the athlete's earlier
nights (running mean, last seven, previous night) and daily stress of the
previous one and seven days. A linear model (Spark ML) predicts the
deviation from the athlete's running mean; its prediction is blended with
the athlete's mean training label by a weight chosen on the last training
month, so the forecast falls back to that mean when the model does not
help there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.periods import as_date
from stridelake.session import shared_dir

FEATURES = ["hist_mean", "mean7", "prev_hrv", "stress_prev_day", "stress_7d", "nights_before"]
BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def night_features(sleep: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per night with HRV: the label and features from earlier data only."""
    nights = sleep.where(F.col("avg_overnight_hrv").isNotNull()).select(
        "athlete_id", "sleep_id", F.col("avg_overnight_hrv").alias("hrv"))
    earlier = Window.partitionBy("athlete_id").orderBy("sleep_id")
    hist = earlier.rowsBetween(Window.unboundedPreceding, -1)
    last7 = earlier.rowsBetween(-7, -1)
    nights = (nights.withColumn("hist_mean", F.avg("hrv").over(hist))
              .withColumn("mean7", F.avg("hrv").over(last7))
              .withColumn("prev_hrv", F.lag("hrv").over(earlier))
              .withColumn("nights_before", F.count(F.lit(1)).over(hist).cast("double")))
    # Each day's stress counts toward the seven following nights.
    spread = daily.select("athlete_id", F.col("daily_stress_score").alias("s"),
                          F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"),
                          F.col("activity_date"))
    by_night = (spread.withColumn("sleep_id", F.date_add("activity_date", F.col("ahead")))
                .groupBy("athlete_id", "sleep_id").agg(
                    F.sum("s").alias("stress_7d"),
                    F.sum(F.when(F.col("ahead") == 1, F.col("s"))).alias("stress_prev_day")))
    feats = nights.join(by_night, ["athlete_id", "sleep_id"], "left")
    return feats.select(
        "athlete_id", "sleep_id", "hrv", "hist_mean",
        F.coalesce("mean7", "hist_mean").alias("mean7"), F.coalesce("prev_hrv", "hist_mean").alias("prev_hrv"),
        F.coalesce("stress_prev_day", F.lit(0.0)).alias("stress_prev_day"),
        F.coalesce("stress_7d", F.lit(0.0)).alias("stress_7d"), "nights_before")


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(train.where(F.col("hist_mean").isNotNull())
                               .withColumn("target", F.col("hrv") - F.col("hist_mean")))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.1,
                             elasticNetParam=0.0, standardization=True).fit(rows)
    return assembler, model


def _predict(assembler, model, rows: DataFrame) -> DataFrame:
    usable = rows.where(F.col("hist_mean").isNotNull())
    out = model.transform(assembler.transform(usable)).select(
        "athlete_id", "sleep_id", (F.col("prediction") + F.col("hist_mean")).alias("model_hrv"))
    return rows.join(out, ["athlete_id", "sleep_id"], "left")


def _baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """The athlete's mean training label, or the mean of all training labels."""
    per_athlete = train.groupBy("athlete_id").agg(F.avg("hrv").alias("_athlete_mean"))
    overall = train.agg(F.avg("hrv").alias("_overall_mean"))
    return (rows.join(per_athlete, "athlete_id", "left").crossJoin(overall)
            .withColumn("base_hrv", F.coalesce("_athlete_mean", "_overall_mean"))
            .drop("_athlete_mean", "_overall_mean"))


def _blend(rows: DataFrame, weight: float) -> DataFrame:
    model = F.coalesce(F.col("model_hrv"), F.col("base_hrv"))
    return rows.withColumn("predicted_hrv", F.col("base_hrv") + F.lit(weight) * (model - F.col("base_hrv")))


def choose_weight(features: DataFrame, split: dt.date, validation_days: int = 31) -> float:
    """Blend weight with the lowest MAE on the last ``validation_days`` before ``split``."""
    v_start = split - dt.timedelta(days=validation_days)
    fit_rows = features.where(F.col("sleep_id") < F.lit(v_start))
    valid = features.where((F.col("sleep_id") >= F.lit(v_start)) & (F.col("sleep_id") < F.lit(split)))
    if fit_rows.where(F.col("hist_mean").isNotNull()).limit(1).count() == 0 or valid.limit(1).count() == 0:
        return 0.0
    assembler, model = _fit(fit_rows)
    scored = _baseline(fit_rows, _predict(assembler, model, valid))
    model_hrv = F.coalesce(F.col("model_hrv"), F.col("base_hrv"))
    maes = scored.agg(*[F.avg(F.abs(F.col("base_hrv") + F.lit(w) * (model_hrv - F.col("base_hrv")) - F.col("hrv")))
                        .alias(f"w{i}") for i, w in enumerate(BLEND_WEIGHTS)]).first()
    best = min(range(len(BLEND_WEIGHTS)), key=lambda i: (maes[f"w{i}"] if maes[f"w{i}"] is not None else float("inf"), i))
    return BLEND_WEIGHTS[best]


def recovery_model(sleep: DataFrame, daily: DataFrame, split: str | dt.date = "2025-09-01") -> DataFrame:
    """Predicted HRV for every night on or after ``split`` that has an HRV label."""
    split = as_date(split)
    # Materialised once in the shared folder: the model is fitted twice on it.
    shared_dir(sleep.sparkSession)
    features = night_features(sleep, daily).checkpoint(eager=True)
    weight = choose_weight(features, split)
    train = features.where(F.col("sleep_id") < F.lit(split))
    test = features.where(F.col("sleep_id") >= F.lit(split))
    if train.where(F.col("hist_mean").isNotNull()).limit(1).count() > 0:
        assembler, model = _fit(train)
        test = _predict(assembler, model, test)
    else:
        test = test.withColumn("model_hrv", F.lit(None).cast("double"))
    out = _blend(_baseline(train, test), weight)
    return out.select("athlete_id", "sleep_id", F.col("hrv").alias("avg_overnight_hrv"), "predicted_hrv")
