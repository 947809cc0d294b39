"""Gap filling against a brute-force interpolation, and clustering on stations with known profiles."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F
from sensorflow.operators.timeseries import weather_gap_fill
from sensorflow.plans import queries as q
from sensorflow.schemas import WEATHER_MEASURES
from sensorflow.sources.tables import read_table
from sensorflow.session import run_dir


def _between(measure, a, b, share):
    if measure == "wind_dir_deg":
        if abs(a - b) == 180:
            return None
        if abs(a - b) > 180:
            a, b = (a + 360, b) if a < b else (a, b + 360)
        return (a + (b - a) * share) % 360
    return a + (b - a) * share


def _brute_fill(rows, max_gap):
    """rows: {(station, hour): [measures]} of present hours -> filled rows {(station, hour): [measures]}."""
    out = {}
    by_station = {}
    for (s, h), v in rows.items():
        by_station.setdefault(s, []).append((h, v))
    for s, series in by_station.items():
        series.sort()
        for (h0, v0), (h1, v1) in zip(series, series[1:]):
            steps = int((h1 - h0).total_seconds() // 3600)
            if 1 < steps <= max_gap + 1:
                for k in range(1, steps):
                    out[(s, h0 + timedelta(hours=k))] = [
                        None if None in (a, b) or -9999 in (a, b) else _between(m, a, b, k / steps)
                        for m, a, b in zip(WEATHER_MEASURES, v0, v1)
                    ]
    return out


def test_gap_fill_matches_brute_force(spark, sf001):
    wx = read_table(spark, sf001, "weather_readings")
    present = {}
    for r in wx.collect():
        h = r["dt"].replace(minute=0, second=0, microsecond=0)
        present.setdefault((r["station_code"], h), []).append([r[m] for m in WEATHER_MEASURES])
    means = {}
    for k, vals in present.items():
        cols = list(zip(*vals))
        means[k] = [None if all(x is None for x in c) else float(np.mean([x for x in c if x is not None])) for c in cols]
    expected = _brute_fill(means, 3)
    got = {(r["station_code"], r["hr"]): (r["filled"], [r[m] for m in WEATHER_MEASURES])
           for r in q.weather_gap_fill(spark, sf001).collect()}
    assert {k for k, (f, _) in got.items() if f} == set(expected)
    assert {k for k, (f, _) in got.items() if not f} == set(means)
    for k, v in expected.items():
        for a, b in zip(got[k][1], v):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_gap_fill_long_gaps_stay_open(spark):
    t0 = datetime(2024, 1, 1)
    rows = [("M1", t0, 10.0), ("M1", t0 + timedelta(hours=2), 20.0), ("M1", t0 + timedelta(hours=10), 0.0)]
    df = spark.createDataFrame(rows, "station_code string, dt timestamp_ntz, temp_c double")
    for m in WEATHER_MEASURES[1:]:
        df = df.withColumn(m, df["temp_c"] * 0 + 1.0)
    filled = {r["hr"]: r["temp_c"] for r in weather_gap_fill(df, max_gap_hours=3).collect() if r["filled"]}
    assert filled == {t0 + timedelta(hours=1): 15.0}


def test_gap_fill_skips_the_sentinel_and_turns_the_short_way(spark):
    rows = [("M1", datetime(2024, 1, 1, 0), -9999.0, 350.0), ("M1", datetime(2024, 1, 1, 2), 20.0, 10.0),
            ("M1", datetime(2024, 1, 1, 4), 24.0, 40.0)]
    wx = spark.createDataFrame(rows, "station_code string, dt timestamp_ntz, temp_c double, wind_dir_deg double")
    for m in WEATHER_MEASURES:
        if m not in wx.columns:
            wx = wx.withColumn(m, F.lit(1.0))
    got = {r["hr"].hour: (r["temp_c"], r["wind_dir_deg"]) for r in weather_gap_fill(wx).where("filled").collect()}
    assert got == {1: (None, 0.0), 3: (22.0, 25.0)}
