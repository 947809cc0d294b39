"""Rolling means and gap filling over per-station time series.

Windows are partitioned by time bucket as well as by series, so one busy
station (a monitor reporting every few minutes) is spread over many tasks
instead of landing in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros, hour_of
from ..schemas import WEATHER_MEASURES

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
# Readings in a 24-hour window up to which it is summed up on its own.
SHORT_WINDOW = 64
# Sentinel that some weather stations store for a missing measure.
MISSING = -9999.0


def _window_sums(value: np.ndarray, day: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of ``value[first:end]`` for the window of each row; a window ends in its row's ``day``.

    Short windows are added up in time order.  A long one is the reading's day
    up to it and what the day before has later than 24 hours ago.  So running
    sums from each day's start and to each day's end give it in one addition,
    however many readings a day has.
    """
    length = end - first
    if length.max() <= SHORT_WINDOW:
        total, padded = np.zeros_like(value), np.append(value, np.zeros(SHORT_WINDOW))
        for k in range(length.max()):
            total += np.where(k < length, padded[first + k], 0.0)
        return total
    starts = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
    ends = np.append(starts[1:], len(day))
    up_to, from_on = np.empty_like(value), np.empty_like(value)
    for a, b in zip(starts, ends):
        np.cumsum(value[a:b], out=up_to[a:b])
        np.cumsum(value[a:b][::-1], out=from_on[a:b][::-1])
    return up_to[end - 1] + np.where(first < np.repeat(starts, ends - starts), from_on[first], 0.0)


def _trailing_day(rows: pa.Table) -> pa.Table:
    """The own rows of one station's week with the count and mean of the 24 hours up to each."""
    rows = rows.combine_chunks()
    series = rows["pollutant"].chunk(0).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) + np.int64(1)
    t = rows["dt"].cast(pa.int64()).fill_null(0).to_numpy()
    # one number orders series and times; it leaves more than a day between series
    key = series * (9 * DAY_US) + t - t.min()
    order = np.argsort(key, kind="stable")
    key, day = key[order], (t // DAY_US)[order] + series[order] * 2**32
    known = rows["value"].is_valid().to_numpy()[order]
    value = np.where(known, rows["value"].to_numpy()[order], 0.0)

    first, end = np.searchsorted(key, key - (DAY_US - 1)), np.searchsorted(key, key, side="right")
    total = _window_sums(value, day, first, end)
    counted = np.append(0, np.cumsum(known))
    n = counted[end] - counted[first]

    own = rows["_own"].to_numpy()[order]
    n, total = n[own], total[own]
    return rows.select(["station_code", "dt", "pollutant"]).take(order[own]).append_column("n_values", pa.array(n)).append_column(
        "mean_24h", pa.array(total / np.maximum(n, 1), mask=n == 0))


def rolling_24h_mean(air: DataFrame) -> DataFrame:
    """Trailing 24-hour mean per station and pollutant at every stored reading.

    The window for a reading at ``t`` holds the same series' rows with time in
    (t - 24h, t].  Rows are grouped by station and week; those of a week's last
    day also go to the next week, as context only.  A task thus sees every row
    it needs while holding at most eight days of one station.
    """
    day = F.floor(epoch_micros(F.col("dt")) / F.lit(DAY_US))
    weeks = F.when(F.pmod(day, F.lit(7)) == 6, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = air.select("station_code", "dt", "pollutant", F.col("value").cast("double").alias("value"),
                      F.floor(day / 7).alias("_week"), F.explode(weeks).alias("_offset"))
    return both.select("station_code", "dt", "pollutant", "value", (F.col("_offset") == 0).alias("_own"),
                       (F.col("_week") + F.col("_offset")).alias("_bucket")).groupBy("station_code", "_bucket").applyInArrow(
        _trailing_day, "station_code string, dt timestamp_ntz, pollutant string, n_values bigint, mean_24h double")


def weather_gap_fill(weather: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Each weather station's hourly series with short gaps filled by linear interpolation.

    A gap of at most ``max_gap_hours`` missing hours between two present hours
    is filled hour by hour, each measure interpolated between its values at the
    neighbouring hours (NULL if either neighbour is NULL or the sentinel -9999).
    Wind direction turns the shorter way round, and stays NULL between opposite
    winds.  Longer gaps stay open.  Present hours are returned as stored, averaged if an hour holds
    several rows; ``filled`` tells the two apart.
    """
    hourly = weather.groupBy("station_code", hour_of(F.col("dt")).alias("hr")).agg(
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES]
    )
    w = Window.partitionBy("station_code").orderBy("hr")
    nxt = hourly.select(
        "*",
        F.lead("hr").over(w).alias("_next_hr"),
        *[F.lead(m).over(w).alias(f"_next_{m}") for m in WEATHER_MEASURES],
    )
    steps = (epoch_micros(F.col("_next_hr")) - epoch_micros(F.col("hr"))) / F.lit(HOUR_US)
    gaps = nxt.withColumn("_steps", steps).where(
        (F.col("_steps") > 1) & (F.col("_steps") <= max_gap_hours + 1)
    )
    gaps = gaps.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_steps").cast("int") - 1)))
    frac = F.col("_k") / F.col("_steps")

    def between(measure: str) -> Column:
        a, b = (F.nullif(F.col(c), F.lit(MISSING)) for c in (measure, f"_next_{measure}"))
        if measure != "wind_dir_deg":
            return a + (b - a) * frac
        turn = F.pmod(b - a + 180, F.lit(360.0)) - 180
        return F.when(turn != -180, F.pmod(a + turn * frac, F.lit(360.0)))

    filled = gaps.select(
        "station_code",
        (F.col("hr") + F.make_dt_interval(hours=F.col("_k"))).alias("hr"),
        *[between(m).alias(m) for m in WEATHER_MEASURES],
        F.lit(True).alias("filled"),
    )
    present = hourly.withColumn("filled", F.lit(False))
    return present.unionByName(filled)


# Reference SQL (DuckDB dialect), used by the tests: the frame (dt - 24 h, dt].
ROLLING_24H_MEAN_SQL = """
SELECT station_code, dt, pollutant,
       count(value) OVER w AS n_values, avg(value) OVER w AS mean_24h
FROM air_readings
WINDOW w AS (PARTITION BY station_code, pollutant ORDER BY dt
             RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW)
"""
