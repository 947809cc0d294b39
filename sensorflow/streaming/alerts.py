"""Keep a list of alerts while readings arrive: periods in which a station's 24-hour mean is above a limit.

A reading may come late by any time and then changes alerts of long ago, so no
watermark would do.  The state is therefore kept in tables:

    <path>/readings/epoch=<n>/month=<month>/   the readings of each micro-batch
    <path>/runs/epoch=<n>/                     runs of high or low readings of the stations and months it touched

Each micro-batch works out the runs of its own stations and months anew.  For
every station and month the runs of the newest micro-batch count.  Alerts follow
from joining runs where months meet.  A micro-batch that is repeated after a
restart writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import finite_or_null
from ..functions.times import month_of
from ..operators.episodes import MARGIN
from ..operators.timeseries import rolling_24h_mean

READINGS = "station_code string, dt timestamp_ntz, value double, epoch bigint, month date"
RUNS = "station_code string, month date, start timestamp_ntz, high boolean, peak double, epoch bigint"
SERIES = ["station_code", "month"]


def _runs(rows: DataFrame, keys: list[str], start: str, peak: str) -> DataFrame:
    """Neighbouring rows of one series with the same ``high`` as one row, with the first start and the highest peak."""
    in_time = Window.partitionBy(*keys).orderBy(start)
    turns = F.coalesce(F.lag("high").over(in_time) != F.col("high"), F.lit(True)).cast("int")
    numbered = rows.withColumn("turn", turns).withColumn("run", F.sum("turn").over(in_time))
    return numbered.groupBy(*keys, "run", "high").agg(F.min(start).alias("start"), F.max(peak).alias("peak"))


class LimitAlerts:
    """The alerts of one pollutant and limit, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, pollutant: str = "pm2_5", limit: float = 25.0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pollutant = pollutant
        self.limit = limit

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch of air readings."""
        value = finite_or_null(F.col("value"))
        new = batch.where((F.col("pollutant") == self.pollutant) & value.isNotNull()).select(
            "station_code", "dt", "value", month_of(F.col("dt")).alias("month"))
        new.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/readings/epoch={epoch}")
        own = self.spark.read.schema(READINGS).option("basePath", f"{self.path}/readings").parquet(f"{self.path}/readings/epoch={epoch}")
        # a reading counts for a day, so one late in a month also touches the next
        next_day = month_of(F.col("dt") + F.expr("INTERVAL 24 HOURS"))
        touched = own.select("station_code", F.explode(F.array(F.col("month"), next_day)).alias("month")).distinct()
        touched.write.mode("overwrite").parquet(f"{self.path}/touched/epoch={epoch}")
        touched = self.spark.read.schema("station_code string, month date").parquet(f"{self.path}/touched/epoch={epoch}")
        months = [r[0] for r in touched.select("month").distinct().collect()]  # bounded by the calendar span of the batch
        before = [r[0] for r in touched.select(F.add_months("month", -1)).distinct().collect()]
        stored = self.spark.read.schema(READINGS).parquet(f"{self.path}/readings").where(F.col("month").isin(months + before))
        # each touched month with the last day of the month before it
        first = F.col("of").cast("timestamp_ntz")
        context = stored.withColumnRenamed("month", "held").join(touched.withColumnRenamed("month", "of"), "station_code").where(
            (F.col("held") == F.col("of")) | (F.col("held") == F.add_months("of", -1)) & (F.col("dt") > first - F.expr("INTERVAL 24 HOURS")))
        # a reading that was delivered twice counts once
        rows = context.groupBy("station_code", "of", "dt").agg(F.max_by("value", "epoch").alias("value"))
        means = rolling_24h_mean(rows.select("station_code", F.col("of").cast("string").alias("pollutant"), "dt", "value"))
        high = means.withColumn("month", F.col("pollutant").cast("date")).where(month_of(F.col("dt")) == F.col("month")).withColumn(
            "high", F.col("mean_24h") > self.limit + MARGIN)
        _runs(high, SERIES, "dt", "mean_24h").select(*SERIES, "start", "high", "peak").write.mode("overwrite").parquet(
            f"{self.path}/runs/epoch={epoch}")

    def watch(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that keeps the alerts up to date, on an ``interval`` or once for what is there.

        Its checkpoint lies in the same folder, so a later call goes on where this one ends.
        """
        # so that there is a list before the first reading
        self.spark.createDataFrame([], RUNS).drop("epoch").write.mode("overwrite").parquet(f"{self.path}/runs/epoch=-1")
        writer = stream.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

    def alerts(self) -> DataFrame:
        """All alerts so far: when each opened, when it closed (NULL while it lasts) and its highest mean."""
        runs = self.spark.read.schema(RUNS).parquet(f"{self.path}/runs")
        newest = F.max("epoch").over(Window.partitionBy(*SERIES))
        current = runs.withColumn("newest", newest).where("epoch = newest")
        joined = _runs(current, ["station_code"], "start", "peak")
        closed = F.lead("start").over(Window.partitionBy("station_code").orderBy("start"))
        return joined.withColumn("closed_at", closed).where("high").select(
            "station_code", F.col("start").alias("opened_at"), "closed_at", F.col("peak").alias("peak_mean"))
