"""Give each air reading the latest weather of its own weather station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros
from ..schemas import WEATHER_MEASURES
from .timeseries import HOUR_US

WEATHER = ["weather_dt", *WEATHER_MEASURES]


def latest_weather_before(air: DataFrame, sites: DataFrame, weather: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Every air reading with the newest weather row of its site's station, at most ``max_age_hours`` old.

    Both sides are merged in time order within buckets as long as the greatest
    age.  The last weather row of a bucket is carried into the next one, so the
    row that counts is always at hand and no task holds a station's whole
    history.  Readings without a weather station skip the merge.
    """
    age = max_age_hours * HOUR_US
    readings = air.select("station_code", "dt", "pollutant", "value").join(
        sites.select("station_code", F.col("weather_station").alias("met_station")), "station_code", "left")
    time = epoch_micros(F.col("dt"))
    bucket = F.floor(time / age).alias("bucket")
    own = F.struct("station_code", "pollutant", "value")
    rows = weather.select(F.col("station_code").alias("met_station"), "dt", F.struct(F.col("dt").alias("weather_dt"), *WEATHER_MEASURES).alias("w"))
    last = rows.groupBy("met_station", bucket).agg(F.max_by("w", "dt").alias("w")).select(
        "met_station", F.col("w.weather_dt").alias("dt"), "w", (F.col("bucket") + 1).alias("bucket"))
    nothing = F.lit(None)
    merged = rows.select("*", bucket).unionByName(last).select("*", nothing.cast(readings.select(own).schema[0].dataType).alias("a")).unionByName(
        readings.where("met_station is not null").select("met_station", "dt", nothing.cast(rows.schema["w"].dataType).alias("w"), bucket, own.alias("a")))
    # at one time weather comes first, so a reading finds the row of its own minute
    in_time = Window.partitionBy("met_station", "bucket").orderBy("dt", F.col("a").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("w", F.last("w", ignorenulls=True).over(in_time)).where("a is not null")
    fresh = epoch_micros(F.col("w.weather_dt")) >= time - age
    matched = found.select("a.station_code", "dt", "a.pollutant", "a.value", "met_station", *(F.when(fresh, F.col("w")[c]).alias(c) for c in WEATHER))
    alone = readings.where("met_station is null").select("station_code", "dt", "pollutant", "value", "met_station", *(
        nothing.cast(matched.schema[c].dataType).alias(c) for c in WEATHER))
    return matched.unionByName(alone)


# Reference SQL (DuckDB dialect), used by the tests.
LATEST_WEATHER_BEFORE_SQL = f"""
SELECT a.station_code, a.dt, a.pollutant, a.value, s.weather_station AS met_station,
       CASE WHEN w.dt >= a.dt - INTERVAL 3 HOUR THEN w.dt END AS weather_dt,
       {", ".join(f"CASE WHEN w.dt >= a.dt - INTERVAL 3 HOUR THEN w.{m} END AS {m}" for m in WEATHER_MEASURES)}
FROM air_network a LEFT JOIN network_sites s USING (station_code)
ASOF LEFT JOIN weather_network w ON w.station_code = s.weather_station AND w.dt <= a.dt
"""
