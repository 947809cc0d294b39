"""Trailing means of series with few and with very many readings a day."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import numpy as np

from sensorflow.operators.timeseries import rolling_24h_mean
from tests.compare import assert_rows

COLUMNS = ["station_code", "dt", "pollutant", "n_values", "mean_24h"]


def _air(spark, rows):
    return spark.createDataFrame(rows, "station_code string, dt timestamp_ntz, pollutant string, value double")


def test_means_equal_those_of_each_window(spark):
    rng, start = np.random.default_rng(5), datetime(2024, 2, 26)
    rows = []
    for pollutant, step in (("co", 3600), ("o3", 977), (None, 40_000)):
        for i in range(12 * 86_400 // step):
            value = None if rng.random() < 0.2 else float(rng.normal(30, 10))
            rows += [("A", start + timedelta(seconds=i * step), pollutant, value)] * (2 if i % 50 == 7 else 1)
    rows += [("C", start + timedelta(hours=i), "co", float(i % 31)) for i in range(300)]
    rows += [("B", start, "co", None), ("B", start + timedelta(hours=24), "co", 1e300), ("B", start + timedelta(hours=48), "co", 1.0)]
    expected = []
    for station, dt, pollutant, _ in rows:
        window = [v for s, t, p, v in rows if (s, p) == (station, pollutant) and dt - timedelta(hours=24) < t <= dt and v is not None]
        expected.append((station, dt, pollutant, len(window), sum(window) / len(window) if window else None))
    assert_rows(rolling_24h_mean(_air(spark, rows)), COLUMNS, expected)


def test_no_frame_is_summed_up_again_for_each_reading(spark):
    """A moving frame costs readings times readings a day, which a busy monitor makes endless."""
    with redirect_stdout(io.StringIO()) as plan:
        rolling_24h_mean(_air(spark, [("A", datetime(2024, 1, 1), "co", 1.0)])).explain()
    assert "RangeFrame" not in plan.getvalue()
