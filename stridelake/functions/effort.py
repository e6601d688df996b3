"""Perceived-effort multipliers: RPE multiplier plus feel adjustment.

Both are held in integer hundredths and divided once, so a total such as
1.15 + 0.10 is exactly 125 / 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rpe_hundredths(rpe: Column) -> Column:
    """RPE at most 4 -> 90, at most 6 -> 100, at most 8 -> 115, else (NULL too) -> 130."""
    return (F.when(rpe <= 4, F.lit(90)).when(rpe <= 6, F.lit(100))
            .when(rpe <= 8, F.lit(115)).otherwise(F.lit(130)))


def feel_hundredths(feel: Column) -> Column:
    """Feel at most 30 -> +10, at least 70 -> -10, otherwise (NULL too) -> 0."""
    return F.when(feel <= 30, F.lit(10)).when(feel >= 70, F.lit(-10)).otherwise(F.lit(0))


def rpe_multiplier(rpe: Column) -> Column:
    return rpe_hundredths(rpe) / F.lit(100.0)


def feel_adjustment(feel: Column) -> Column:
    return feel_hundredths(feel) / F.lit(100.0)


def total_multiplier(rpe: Column, feel: Column) -> Column:
    return (rpe_hundredths(rpe) + feel_hundredths(feel)) / F.lit(100.0)
