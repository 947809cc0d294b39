"""The list of alerts depends on the readings alone: not on their order, the micro-batches or restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import queries as q
from sensorflow.session import run_dir
from sensorflow.sources.tables import read_table
from sensorflow.streaming.alerts import LimitAlerts
from sensorflow.streaming.ingest_stream import read_landed

AIR = "station_code string, dt timestamp_ntz, pollutant string, value double"


def plain_alerts(rows, pollutant="pm2_5", limit=25.0):
    """Alerts of all readings at once, mean by mean."""
    series = {}
    for station, dt, name, value in rows:
        if name == pollutant and value is not None and abs(value) < float("inf"):
            series.setdefault(station, []).append((dt, value))
    out = []
    for station, own in series.items():
        own.sort()
        first, total, opened = 0, 0.0, None
        for dt, value in own:
            total += value
            while own[first][0] <= dt - timedelta(hours=24):
                total -= own[first][1]
                first += 1
            mean = total / (own.index((dt, value), first) - first + 1)
            if mean > limit + 0.000001:
                opened, peak = (opened, max(peak, mean)) if opened else (dt, mean)
            elif opened:
                out.append((station, opened, dt, round(peak, 6)))
                opened = None
        if opened:
            out.append((station, opened, None, round(peak, 6)))
    return sorted(out, key=repr)


def _sorted(df):
    return sorted(((*tuple(r)[:3], round(r[3], 6)) for r in df.collect()), key=repr)


@pytest.mark.parametrize("fixture", ["sf0001", "odd"])
def test_alerts_of_the_network(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    rows = [tuple(r) for r in read_table(spark, folder, "air_network").select("station_code", "dt", "pollutant", "value").collect()]
    want = plain_alerts(rows)
    assert want and _sorted(q.limit_alerts(spark, folder)) == want
    assert q.limit_alerts(spark, folder, "no such pollutant").count() == 0


def test_no_alerts_without_readings(spark):
    landing = run_dir(spark, "test-no-rows")
    spark.createDataFrame([], AIR).write.parquet(landing)
    watched = LimitAlerts(spark, run_dir(spark, "test-no-alerts"))
    watched.watch(read_landed(spark, landing, spark.read.parquet(landing).schema)).awaitTermination()
    assert watched.alerts().count() == 0


def test_late_readings_and_restarts(spark):
    """Readings of three months come in any order, in several micro-batches of two runs; one batch is repeated."""
    rng = random.Random(3)
    start = datetime(2024, 1, 20)
    rows = [(s, start + timedelta(hours=h, minutes=30 * (h % 50 == 0)), "pm2_5", None if rng.random() < 0.05 else 25 + 9 * rng.uniform(-1, 1) + 6 * (h // 200 % 2))
            for s in "AB" for h in range(1200) if rng.random() < 0.6]
    rng.shuffle(rows)
    landing = run_dir(spark, "test-alert-rows")
    watched = LimitAlerts(spark, run_dir(spark, "test-alerts"))
    for part in (rows[:500], rows[500:]):
        for k in range(0, len(part), 250):
            spark.createDataFrame(part[k:k + 250], AIR).coalesce(1).write.mode("append").parquet(landing)
        watched.watch(read_landed(spark, landing, spark.read.parquet(landing).schema, max_files_per_trigger=1)).awaitTermination()
        assert _sorted(watched.alerts()) == plain_alerts(rows[:500] if part is not rows[500:] and len(part) == 500 else rows)
    last = spark.read.parquet(f"{watched.path}/runs").agg(F.max("epoch")).first()[0]
    assert last >= 4
    again = spark.read.schema("station_code string, dt timestamp_ntz, value double").parquet(f"{watched.path}/readings/epoch={last}").select(
        "station_code", "dt", F.lit("pm2_5").alias("pollutant"), "value").collect()
    watched.add(spark.createDataFrame(again, AIR), last)
    watched.add(spark.createDataFrame(again, AIR), last + 1)  # delivered twice
    assert _sorted(watched.alerts()) == plain_alerts(rows)
