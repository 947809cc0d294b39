"""High-pollution episodes, and which of them stations of one region share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null
from ..functions.times import epoch_micros, hour_of
from .timeseries import HOUR_US

# A mean must exceed the limit by more than rounding can explain.
MARGIN = 0.000001
# Hours in a bucket of the interval join.
BUCKET_HOURS = 48


def episodes(air: DataFrame, pollutant: str = "pm2_5", limit: float = 50.0) -> DataFrame:
    """Longest runs of consecutive hours whose mean is above ``limit``: station_code, start, hours, first and last hour number."""
    rows = air.where(F.col("pollutant") == pollutant).select("station_code", hour_of(F.col("dt")).alias("hr"), finite_or_null(F.col("value")).alias("v"))
    high = rows.groupBy("station_code", "hr").agg(F.avg("v").alias("v")).where(F.col("v") > limit + MARGIN).select(
        "station_code", "hr", F.floor(epoch_micros(F.col("hr")) / HOUR_US).alias("hour"))
    # consecutive hours keep their distance from their number in the series
    run = F.col("hour") - F.row_number().over(Window.partitionBy("station_code").orderBy("hour"))
    return high.withColumn("run", run).groupBy("station_code", "run").agg(
        F.min("hr").alias("start"), F.count("*").alias("hours"), F.min("hour").alias("first"), F.max("hour").alias("last")).drop("run")


def overlapping_episodes(air: DataFrame, sites: DataFrame, pollutant: str = "pm2_5", limit: float = 50.0) -> DataFrame:
    """Pairs of episodes of different stations of a region that have hours in common, each pair once.

    Episodes meet in the time buckets that they touch, so the join compares
    neighbours in time only.  A pair that shares several buckets is kept in
    the one where its common hours begin.
    """
    known = episodes(air, pollutant, limit).join(sites.select("station_code", "region"), "station_code")
    placed = known.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("first") / BUCKET_HOURS), F.floor(F.col("last") / BUCKET_HOURS))))
    a, b = (placed.select("region", "bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("station_code", "start", "hours", "first", "last")))
            for side in "ab")
    begin, end = F.greatest("first_a", "first_b"), F.least("last_a", "last_b")
    both = a.join(b, ["region", "bucket"]).where(
        (F.col("station_code_a") < F.col("station_code_b")) & (begin <= end) & (F.floor(begin / BUCKET_HOURS) == F.col("bucket")))
    return both.select("region", F.col("station_code_a").alias("station_a"), "start_a", "hours_a",
                       F.col("station_code_b").alias("station_b"), "start_b", "hours_b", (end - begin + 1).alias("shared_hours"))


# Reference SQL (DuckDB dialect), used by the tests.
OVERLAPPING_EPISODES_SQL = """
WITH h AS (SELECT station_code, date_trunc('hour', dt) AS hr FROM air_network
           WHERE pollutant = 'pm2_5' AND isfinite(value) GROUP BY 1, 2 HAVING avg(value) > 50.000001),
r AS (SELECT *, hr - to_hours(row_number() OVER (PARTITION BY station_code ORDER BY hr)) AS run FROM h),
e AS (SELECT station_code, region, min(hr) AS s, max(hr) AS l, count(*) AS n
      FROM r JOIN network_sites USING (station_code) GROUP BY station_code, region, run)
SELECT a.region, a.station_code AS station_a, a.s AS start_a, a.n AS hours_a, b.station_code AS station_b, b.s AS start_b,
       b.n AS hours_b, date_diff('hour', greatest(a.s, b.s), least(a.l, b.l)) + 1 AS shared_hours
FROM e a JOIN e b ON a.region = b.region AND a.station_code < b.station_code AND a.s <= b.l AND b.s <= a.l
"""
