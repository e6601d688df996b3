"""Heart-rate samples that stand out from those around them as sensor errors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridelake.functions.zones import ZONES
from stridelake.operators.load import KEY, stored_keys, zone_counts


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for a row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _median(values: Column) -> Column:
    """Of an array without NULLs; the mean of the middle two for an even number."""
    n = F.size(values)
    return _once(F.array_sort(values), lambda ordered: (
        F.element_at(ordered, (n / 2 + 0.5).cast("int")) + F.element_at(ordered, (n / 2 + 1).cast("int"))) / F.lit(2.0))


def spike_samples(activities: DataFrame, samples: DataFrame, min_bpm: float = 10, factor: float = 5, reach: int = 5) -> DataFrame:
    """Samples of stored activities whose heart rate is far from the median of those around them.

    "Around" is the sample itself and up to ``reach`` with a heart rate on either
    side. "Far" is more than ``min_bpm`` and more than ``factor`` times the median
    distance of these from their median. A spike still counts for its neighbours.
    A median is far from a sample only if half of the values are, all on one side;
    few samples pass that count, and only theirs are sorted.
    """
    order = Window.partitionBy(*KEY).orderBy("record_number")
    measured = samples.where(F.col("heart_rate").isNotNull()).select(*KEY, "record_number", "timestamp", "heart_rate")
    others = {f"_{way.__name__}{i}": way("heart_rate", i).over(order) for way in (F.lag, F.lead) for i in range(1, reach + 1)}
    near = measured.join(stored_keys(activities), KEY, "left_semi").select("*", *(c.alias(name) for name, c in others.items()))

    def count(condition: Callable[[Column], Column]) -> Column:
        return sum((F.when(condition(F.col(c)), 1).otherwise(0) for c in others), F.lit(0))

    n, rate = count(Column.isNotNull) + 1, F.col("heart_rate")
    above, below = count(lambda c: c - rate > F.lit(min_bpm)), count(lambda c: rate - c > F.lit(min_bpm))
    values = F.array_compact(F.array("heart_rate", *others))
    # Exploding keeps the medians apart from the test before them; as one filter, both would be computed for every row.
    some = F.explode(F.when(F.greatest(above, below) * 2 >= n, F.array(values)))
    judged = near.select(*measured.columns, some.alias("_near")).withColumn("median_bpm", _median(F.col("_near")))
    typical = _once(F.col("median_bpm"), lambda m: _median(F.transform("_near", lambda x: F.abs(x - m))))
    off = F.abs(rate - F.col("median_bpm"))
    return (judged.where((off > F.lit(min_bpm)) & (off > F.lit(factor) * typical))
            .select(*KEY, "record_number", "timestamp", "heart_rate", "median_bpm"))


def zone_minutes_without_spikes(activities: DataFrame, samples: DataFrame, spikes: DataFrame) -> DataFrame:
    """Zone minutes of every stored activity with a heart rate, with and without ``spikes``.

    Both are counted per activity first; spikes are few, so samples are not read
    against them.
    """
    counts = zone_counts(samples).join(stored_keys(activities), KEY, "left_semi")
    taken = zone_counts(spikes).select(*KEY, F.col("n_hr").alias("_spikes"), *(F.col(f"n{i}").alias(f"_s{i}") for i in ZONES))
    joined = counts.join(taken, KEY, "left").fillna(0, ["_spikes", *(f"_s{i}" for i in ZONES)])
    return joined.select(
        *KEY, F.col("n_hr").alias("hr_samples"), F.col("_spikes").alias("spikes"),
        *((F.col(f"n{i}") / F.lit(60.0)).alias(f"z{i}_minutes") for i in ZONES),
        *(((F.col(f"n{i}") - F.col(f"_s{i}")) / F.lit(60.0)).alias(f"clean_z{i}_minutes") for i in ZONES))
