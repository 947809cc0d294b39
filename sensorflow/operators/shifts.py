"""Find the days on which a station's level jumps for good, as after a sensor was swapped or moved."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null

# Smallest price of a cut, so that a constant series has none.
LEAST = 0.000001


def cheapest_cuts(y: np.ndarray, price: float) -> list[int]:
    """Where to cut ``y`` into runs so that squared distances from the runs' means and ``price`` per cut are least.

    Works forward over the ends of the last run.  A start that even without a
    further cut costs more than the best so far can never win again and is
    dropped, so a series with shifts takes little more than linear time.
    """
    y = y - y.mean()  # keeps the sums of squares exact enough
    total, square = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    best, cuts, before = np.zeros(len(y) + 1), np.zeros(len(y) + 1, int), np.zeros(len(y) + 1, int)
    best[0] = -price
    starts = np.array([0])
    for end in range(1, len(y) + 1):
        own = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        cost = best[starts] + own
        pick = np.lexsort((cuts[starts], cost))[0]
        best[end], before[end] = cost[pick] + price, starts[pick]
        cuts[end] = cuts[starts[pick]] + 1
        starts = np.append(starts[cost <= best[end]], end)
    found, end = [], len(y)
    while before[end]:
        end = before[end]
        found.append(int(end))
    return found[::-1]


def _shifts(price: float):
    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        y = series["mean"].to_numpy()
        step = np.diff(y)
        spread = (step @ step) / (2 * len(step)) if len(step) else 0.0
        cuts = cheapest_cuts(y, price * np.log(len(y)) * spread + LEAST)
        runs = [y[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(y)])]
        return pd.DataFrame({"station_code": series["station_code"].iloc[0], "pollutant": series["pollutant"].iloc[0],
                             "shift_day": series["day"].to_numpy(object)[cuts], "mean_before": runs[:-1], "mean_after": runs[1:]})

    return find


def sensor_shifts(air: DataFrame, price: float = 10.0) -> DataFrame:
    """Days on which the daily mean of a station and pollutant changes its level, with the means on either side.

    ``price`` says how much a cut must explain, in units of the usual change
    from day to day.  A series reaches its task as one row per day, so its size
    depends on the time span alone.
    """
    days = air.select("station_code", "pollutant", F.col("dt").cast("date").alias("day"), finite_or_null(F.col("value")).alias("v")).where(
        "v is not null").groupBy("station_code", "pollutant", "day").agg(F.avg("v").alias("mean"))
    return days.groupBy("station_code", "pollutant").applyInPandas(
        _shifts(price), "station_code string, pollutant string, shift_day date, mean_before double, mean_after double")
