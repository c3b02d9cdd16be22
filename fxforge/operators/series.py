"""Time series of bounded length, one per key: smoothing and steady periods.

A pair has at most one row per day of the calendar, so a whole series fits one task
easily, and series are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def exponential_mean(values: np.ndarray, weight: float) -> np.ndarray:
    """Each value mixed by ``weight`` into the mean so far, which starts at the first value."""
    means = values.astype(float)
    for i in range(1, len(means)):
        means[i] = (1 - weight) * means[i - 1] + weight * means[i]
    return means


def smoothed(rows: DataFrame, key: str, day: str, value: str, weight: float) -> DataFrame:
    """Exponentially weighted mean and volatility (of logarithmic changes) of positive series.

    Returns ``day, key, value, smoothed, volatility``; the volatility is NULL on a key's first row.
    """

    def smooth(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(day, ignore_index=True)
        changes = np.log(series[value].to_numpy()[1:] / series[value].to_numpy()[:-1])
        volatility = np.sqrt(exponential_mean(changes**2, weight)).tolist()
        return series.assign(
            smoothed=exponential_mean(series[value].to_numpy(), weight), volatility=pd.Series([None, *volatility], dtype=object)
        )

    schema = f"{day} date, {key} string, {value} double, smoothed double, volatility double"
    return rows.select(day, key, value).groupBy(key).applyInPandas(smooth, schema)


def cheapest_cut(values: np.ndarray, price: float) -> list[int]:
    """Starts of the periods whose squared distances from their means, plus ``price`` each, add up to least.

    ``best[t]`` is the least cost of the first ``t`` values. A start that costs more than ``best[t]``
    even without a new period can't be part of a cheaper cut later, and is dropped.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    best, previous = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    starts = np.zeros(0, int)
    for t in range(1, len(values) + 1):
        starts = np.append(starts, t - 1)
        spread = squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        costs = best[starts] + np.maximum(spread, 0)
        least = costs.argmin()
        best[t], previous[t] = costs[least] + price, starts[least]
        starts = starts[costs <= best[t] + 1e-9]
    cut, t = [], len(values)
    while t:
        t = int(previous[t])
        cut.append(t)
    return cut[::-1]


def steady_periods(rows: DataFrame, key: str, day: str, value: str, price: float) -> DataFrame:
    """Cut each positive series into periods of a steady level: ``key, first_day, last_day, n_days, level``.

    Distances are between logarithms, so the unit of a series doesn't matter. ``price`` is what a
    further period has to save.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(day, ignore_index=True)
        logs = np.log(series[value].to_numpy())
        starts = cheapest_cut(logs, price)
        stops = [*starts[1:], len(logs)]
        return pd.DataFrame(
            {
                key: series[key].iloc[0],
                "first_day": series[day].to_numpy()[starts],
                "last_day": series[day].to_numpy()[np.array(stops) - 1],
                "n_days": np.subtract(stops, starts),
                "level": [float(np.exp(logs[a:b].mean())) for a, b in zip(starts, stops)],
            }
        )

    schema = f"{key} string, first_day date, last_day date, n_days long, level double"
    return rows.select(day, key, value).groupBy(key).applyInPandas(cut, schema)
