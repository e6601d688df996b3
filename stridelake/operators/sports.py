"""Telling an activity's sport from its samples.

A decision tree (Spark ML) learns sports from the speed, cadence, heart rate,
power and altitude of activities that name theirs. Activities are dealt into
folds by key and each fold is judged by a tree that learnt from the others, so
no activity's own sport takes part in its prediction.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.session import shared_dir

KEY = ["athlete_id", "activity_id"]
NO_VALUE = -1.0  # below every real measure, so that a tree can set missing ones apart


def sample_measures(samples: DataFrame) -> DataFrame:
    """One row per activity: what its samples say about the sport."""
    measures = {f"{column}_mean": F.avg(column) for column in ("speed", "cadence", "heart_rate", "power")}
    measures |= {f"{column}_share": F.count(column) / F.count(F.lit(1)) for column in ("speed", "distance", "cadence", "altitude")}
    measures |= {"speed_spread": F.stddev_pop("speed"), "climb": F.max("altitude") - F.min("altitude")}
    return samples.groupBy(*KEY).agg(*[F.coalesce(F.nanvl(m.cast("double"), F.lit(NO_VALUE)), F.lit(NO_VALUE)).alias(name)
                                       for name, m in measures.items()])


def _most_frequent_elsewhere(activities: DataFrame) -> Column:
    """The sport that most other activities have; the first by name of equally frequent ones."""
    most = activities.where("sport is not null").groupBy("sport").count().orderBy(F.desc("count"), "sport").head(2)
    if not most:
        return F.lit(None).cast("string")
    first, second = most[0], most[1] if len(most) > 1 else None
    own_decides = second and (second["count"], first["sport"]) > (first["count"] - 1, second["sport"])
    without_own = second["sport"] if own_decides else first["sport"] if first["count"] > 1 else None
    return F.when(F.col("sport") == first["sport"], F.lit(without_own)).otherwise(F.lit(first["sport"]))


def activity_sports(activities: DataFrame, samples: DataFrame, folds: int = 3) -> DataFrame:
    """``sport`` and ``predicted_sport`` of every stored activity with a sample.

    The prediction is a sport that another activity has, and NULL only if none has any.
    """
    shared_dir(activities.sparkSession)
    measured = sample_measures(samples).join(activities.select(*KEY, "sport"), KEY)
    measured = measured.withColumn("fold", F.pmod(F.xxhash64(*KEY), F.lit(folds)))
    names = [c for c in measured.columns if c not in (*KEY, "sport", "fold")]
    rows = VectorAssembler(inputCols=names, outputCol="measures").transform(measured.checkpoint())
    judged = None
    for fold in range(folds):
        part, others = rows.where(F.col("fold") == fold), rows.where((F.col("fold") != fold) & F.col("sport").isNotNull())
        if others.isEmpty():
            predicted = part.withColumn("predicted_sport", _most_frequent_elsewhere(activities))
        else:
            indexer = StringIndexer(inputCol="sport", outputCol="label").fit(others)
            sports = F.array(*map(F.lit, indexer.labels))
            if len(indexer.labels) == 1:
                predicted = part.withColumn("predicted_sport", sports[0])
            else:
                tree = DecisionTreeClassifier(featuresCol="measures", maxDepth=8, seed=1).fit(indexer.transform(others))
                predicted = tree.transform(part).withColumn("predicted_sport", sports[F.col("prediction").cast("int")])
        predicted = predicted.select(*KEY, "sport", "predicted_sport")
        judged = predicted if judged is None else judged.unionByName(predicted)
    return judged
