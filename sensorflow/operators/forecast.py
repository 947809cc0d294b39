"""Forecast a pollutant one day ahead for every air station.

The forecast for an hour is the station's usual level at that hour of the day,
moved by what was measured at least a day before: the level of the last known
hour, day and week, and the weather.  A linear model, trained on all stations
together, says how far.  Missing measurements move nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null
from ..functions.times import hour_of
from ..schemas import WEATHER_MEASURES

# The calendar hour 25 hours back is the last one that is wholly known a day ahead.
KNOWN = 25
# Hours back over which readings are averaged: the last known hour, day and week.
SPANS = {"last_hour": KNOWN, "last_day": KNOWN + 23, "last_week": KNOWN + 167}
NO_READING = -9999.0
# With few hours to learn from, the model stays near the stations' levels.
CAUTION = 5000
INPUTS = ["usual", *SPANS, *WEATHER_MEASURES]


def hourly_series(air: DataFrame, pollutant: str) -> DataFrame:
    """Mean of the finite values per station and calendar hour (station_code, hr, actual)."""
    rows = air.where(F.col("pollutant") == pollutant.lower()).select(
        "station_code", hour_of(F.col("dt")).alias("hr"), finite_or_null(F.col("value")).alias("value"))
    return rows.where("value is not null").groupBy("station_code", "hr").agg(F.avg("value").alias("actual"))


def split_time(series: DataFrame, share: float = 0.9) -> Column:
    """Whether an hour belongs to the first ``share`` of the whole time span."""
    ends = series.agg(F.min("hr").alias("first"), F.max("hr").alias("last")).first()
    if ends["first"] is None:
        return F.lit(True)
    return F.col("hr") <= F.lit(ends["first"] + share * (ends["last"] - ends["first"]))


def usual_levels(series: DataFrame) -> DataFrame:
    """Per station its mean level, and how far each hour of the day lies from it on average."""
    hod = series.groupBy("station_code", F.hour("hr").alias("hod")).agg(F.sum("actual").alias("s"), F.count("*").alias("n"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hod", F.col("s") / F.col("n"))))  # at most 24 entries
    return hod.groupBy("station_code").agg((F.sum("s") / F.sum("n")).alias("level"), by_hour.alias("by_hour"))


def _weather_by_hour(weather: DataFrame) -> DataFrame:
    """Mean of each weather measure per calendar hour over all stations, as the distance from its overall mean."""
    clean = weather.select(hour_of(F.col("dt")).alias("at"), *(
        F.when(F.col(m) != NO_READING, finite_or_null(F.col(m))).alias(m) for m in WEATHER_MEASURES))
    return clean.groupBy("at").agg(*(F.avg(m).alias(m) for m in WEATHER_MEASURES))


def inputs(series: DataFrame, weather: DataFrame, levels: DataFrame, weather_means: dict[str, float]) -> DataFrame:
    """``series`` with ``level`` and the model's INPUTS, all from data at least 24 hours older than ``hr``.

    Readings count by their distance from the station's level, weather by that
    from ``weather_means``.  Stations without a level are left out.  A window
    holds one station's hours, so its size depends on the time span alone.
    """
    hours = F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("hr"))
    by_time = Window.partitionBy("station_code").orderBy("hours")
    before = {name: F.avg("actual").over(by_time.rangeBetween(-back, -KNOWN)) - F.col("level") for name, back in SPANS.items()}
    usual = F.try_element_at("by_hour", F.hour("hr")) - F.col("level")
    known = _weather_by_hour(weather).select((F.col("at") + F.expr(f"INTERVAL {KNOWN} HOURS")).alias("hr"), *(
        (F.col(m) - weather_means.get(m, 0.0)).alias(m) for m in WEATHER_MEASURES))
    rows = series.withColumn("hours", hours).join(levels, "station_code").select("*", *(c.alias(n) for n, c in before.items()), usual.alias("usual"))
    return rows.join(known, "hr", "left").select(
        "station_code", "hr", "actual", "level", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in INPUTS))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(rows)


class Forecaster:
    """A trained model in a folder: the regression, the stations' levels and the mean weather."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def train(self, series: DataFrame, weather: DataFrame) -> Forecaster:
        """Learn from hourly readings (station_code, hr, actual) and write the model; needs at least one hour."""
        spark = series.sparkSession
        usual_levels(series).write.parquet(f"{self.path}/levels")
        last = series.agg(F.max("hr")).first()[0]
        earlier = weather.where(F.col("dt") <= F.lit(last))
        _weather_by_hour(earlier).agg(*(F.avg(m).alias(m) for m in WEATHER_MEASURES)).write.parquet(f"{self.path}/weather")
        rows = inputs(series, weather, spark.read.parquet(f"{self.path}/levels"), self._weather_means(spark))
        target = _assembled(rows).select("inputs", (F.col("actual") - F.col("level")).alias("label"))
        LinearRegression(featuresCol="inputs", solver="l-bfgs", regParam=CAUTION / series.count()).fit(target).write().save(f"{self.path}/regression")
        return self

    def _weather_means(self, spark) -> dict[str, float]:
        return {m: x for m, x in spark.read.parquet(f"{self.path}/weather").first().asDict().items() if x is not None}

    def forecast(self, series: DataFrame, weather: DataFrame) -> DataFrame:
        """``series`` with the forecast for each of its hours (``predicted``); ``actual`` may be NULL for hours to come."""
        spark = series.sparkSession
        model = LinearRegressionModel.load(f"{self.path}/regression").setPredictionCol("moved")
        rows = inputs(series, weather, spark.read.parquet(f"{self.path}/levels"), self._weather_means(spark))
        return model.transform(_assembled(rows)).select("station_code", "hr", "actual", (F.col("level") + F.col("moved")).alias("predicted"), "level")


def hours_to_come(series: DataFrame, hours: int = 24) -> DataFrame:
    """``series`` and, after its last hour, ``hours`` more for every station, without readings."""
    last = series.agg(F.max("hr").alias("last"))
    ahead = reduce(DataFrame.unionByName, (last.select((F.col("last") + F.expr(f"INTERVAL {h} HOURS")).alias("hr")) for h in range(1, hours + 1)))
    new = series.select("station_code").distinct().join(F.broadcast(ahead)).select("station_code", "hr", F.lit(None).cast("double").alias("actual"))
    return series.unionByName(new)


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: hours compared, and the root mean squared errors of the forecasts and of the stations' levels."""
    def rmse(c: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2)))

    return forecasts.where("actual is not null").agg(F.count("*").alias("hours"), rmse("predicted").alias("rmse"), rmse("level").alias("rmse_of_levels"))
