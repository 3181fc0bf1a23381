"""Lasting shifts of level in daily series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def cut_levels(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the cheapest cut of a series into levels begins each of them.

    A cut costs the squared distances from the level means and, for every
    level, ``penalty`` times the noise (half the mean squared step) times the
    logarithm of the series' length.  Among equally cheap cuts the one with
    the fewest levels counts.
    """
    n, x = len(values), values - values[0]
    total, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    each = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    cost, levels, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(shortest, n), n + 1):
        start = np.arange(0, max(1, end - shortest + 1))
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = cost[start] + np.maximum(spread, 0) + each
        cheapest = np.flatnonzero(whole <= whole.min() * (1 + 1e-12) + 1e-9)
        best = cheapest[np.argmin(levels[cheapest])]
        cost[end], levels[end], begins[end] = whole[best], levels[best] + 1, best
    cuts, end = [], n
    while end:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1]


def level_shifts(series: DataFrame, entity: str, day: str, value: str, shortest: int = 30, penalty: float = 3.0) -> DataFrame:
    """One row per entity and level of its series: segment_start, segment_end, days, level, shift (from the level before).

    ``series`` has one row per entity and day, so an entity's series is
    bounded by the time span; each is cut by dynamic programming in one task.
    Levels last ``shortest`` values at least; a series too short for two has one.
    """
    kind = dict(series.dtypes)[entity]

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day)
        values = rows[value].to_numpy(float)
        edges = [*cut_levels(values, shortest, penalty), len(values)]
        level = pd.Series([values[a:b].mean() for a, b in zip(edges, edges[1:])])
        days = rows[day].to_numpy()
        return pd.DataFrame({
            entity: rows[entity].iloc[0], "segment_start": days[edges[:-1]], "segment_end": days[np.array(edges[1:]) - 1],
            "days": np.diff(edges), "level": level, "shift": level.diff().astype(object).where(level.index > 0, None)})

    return series.select(entity, day, value).groupBy(entity).applyInPandas(
        cut, f"{entity} {kind}, segment_start date, segment_end date, days long, level double, shift double")
