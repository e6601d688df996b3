"""Phases of steady training: the best cut of each athlete's weekly load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUAL = 1e-9  # of the sum of squares: costs closer than this count as equal


def best_cut(load: np.ndarray, min_weeks: int = 3) -> list[int]:
    """Lengths of the phases with the lowest cost.

    A phase costs the squared differences of its weeks from their mean, plus
    ln(n) times the mean squared difference between successive weeks of the
    series. Of equally good cuts the one with fewer phases wins, then the
    one whose first differing phase is shorter. ``left[p][i]`` is the least
    spread of the weeks from ``i`` on in ``p`` phases; it grows with the square
    of the number of weeks for each number of phases.
    """
    n = len(load)
    if n < 2 * min_weeks:
        return [n]
    total, squares = np.concatenate([[0], np.cumsum(load)]), np.concatenate([[0], np.cumsum(load * load)])

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        """Of the phases from ``start`` to before each of ``ends``."""
        sums = total[ends] - total[start]
        return np.maximum(squares[ends] - squares[start] - sums * sums / (ends - start), 0.0)

    phase_cost, tolerance = np.log(n) * np.mean(np.diff(load) ** 2), EQUAL * squares[-1]
    left = [np.full(n + 1, np.inf)]
    left[0][n] = 0.0
    for phases in range(1, n // min_weeks + 1):
        row = np.full(n + 1, np.inf)
        for start in range(n - phases * min_weeks + 1):
            ends = np.arange(start + min_weeks, n + 1)
            row[start] = np.min(spread(start, ends) + left[-1][ends])
        left.append(row)
    costs = np.array([row[0] + phases * phase_cost for phases, row in enumerate(left)])
    phases = int(np.flatnonzero(costs <= costs.min() + tolerance)[0])
    allowed, at, lengths = costs.min() + tolerance - phases * phase_cost, 0, []
    for after in range(phases - 1, -1, -1):
        ends = np.arange(at + min_weeks, n + 1)
        spent = spread(at, ends)
        first = int(np.flatnonzero(spent + left[after][ends] <= max(allowed, np.min(spent + left[after][ends])))[0])
        allowed -= spent[first]
        lengths.append(int(ends[first]) - at)
        at = int(ends[first])
    return lengths


def training_phases(weekly: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Phases of steady ``weekly_stress`` per athlete, weeks without a row counting as 0.

    A phase has at least ``min_weeks`` weeks; a shorter history is one phase. Each
    athlete's weeks are cut on their own, a group of at most one row a week.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        weeks = pd.to_datetime(rows["week_start"])
        at = ((weeks - weeks.min()).dt.days // 7).to_numpy()
        load = np.zeros(at.max() + 1)
        load[at] = rows["weekly_stress"].fillna(0.0)
        lengths = np.array(best_cut(load, min_weeks))
        ends = np.cumsum(lengths)
        return pd.DataFrame({
            "athlete_id": rows["athlete_id"].iloc[0], "phase": np.arange(1, len(ends) + 1),
            "start_week": (weeks.min() + pd.to_timedelta(7 * (ends - lengths), "D")).date,
            "end_week": (weeks.min() + pd.to_timedelta(7 * (ends - 1), "D")).date,
            "weeks": lengths, "mean_stress": np.add.reduceat(load, ends - lengths) / lengths})

    return weekly.select("athlete_id", "week_start", F.col("weekly_stress").cast("double")).groupBy("athlete_id").applyInPandas(
        cut, "athlete_id long, phase int, start_week date, end_week date, weeks int, mean_stress double")
