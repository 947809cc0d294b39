"""Data-quality checks: gaps, unit conflicts, label spellings and station-name drift.

Each check aggregates first, then compares within the (small) aggregate, so
nothing per reading is collected into a group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_label
from ..functions.times import hour_of


def missing_weather_hours(weather: DataFrame) -> DataFrame:
    """Hours between each weather station's first and last reading that hold no row.

    The expected hours are generated per station from its first and last hour
    (bounded by the time span, not by the data) and anti-joined with the hours
    present; both sides are shuffled on (station, hour), so no station's series
    is gathered in one task.
    """
    present = weather.select("station_code", hour_of(F.col("dt")).alias("hr")).distinct()
    span = present.groupBy("station_code").agg(F.min("hr").alias("lo"), F.max("hr").alias("hi"))
    expected = span.select(
        "station_code", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hr")
    )
    return expected.join(present, ["station_code", "hr"], "left_anti")


def unit_conflicts(air: DataFrame) -> DataFrame:
    """Pollutant labels stored with two or more distinct non-NULL units, one row per (label, unit)."""
    per_station = air.where(F.col("unit").isNotNull()).groupBy("pollutant", "unit", "station_code").agg(
        F.count("*").alias("n")
    )
    per_unit = per_station.groupBy("pollutant", "unit").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_stations")
    )
    n_units = F.count("*").over(Window.partitionBy("pollutant"))
    return per_unit.withColumn("_units", n_units).where(F.col("_units") > 1).drop("_units")


def pollutant_label_variants(air: DataFrame) -> DataFrame:
    """Labels whose folded spelling (lower case, no accents, letters and digits only) is shared."""
    labels = air.groupBy("pollutant").agg(F.count("*").alias("n_rows"))
    folded = labels.withColumn("folded", fold_label(F.col("pollutant")))
    n_labels = F.count("*").over(Window.partitionBy("folded"))
    return folded.withColumn("n_labels", n_labels).where(F.col("n_labels") > 1).select(
        "folded", "pollutant", "n_rows", "n_labels"
    )


def station_name_variants(air: DataFrame) -> DataFrame:
    """Station codes stored under two or more distinct names, one row per (code, name)."""
    names = air.where(F.col("station_name").isNotNull()).groupBy("station_code", "station_name").agg(
        F.count("*").alias("n_rows"), F.max("dt").alias("last_dt")
    )
    n_names = F.count("*").over(Window.partitionBy("station_code"))
    return names.withColumn("_names", n_names).where(F.col("_names") > 1).drop("_names")


def next_weather_requests(weather: DataFrame, payloads: DataFrame, first: date, last: date) -> DataFrame:
    """The date ranges per weather station that are still worth asking for, between two days (both included).

    A day is open if the table lacks one of its hours and no request that covers
    it was answered on a later day.  Neighbouring open days make one range;
    ``missing_hours`` counts its hours without a row.
    """
    day, ends = F.col("dt").cast("date").alias("day"), (F.lit(first), F.lit(last))
    stations = weather.select("station_code").union(payloads.select("station_code")).distinct()
    days = stations.withColumn("day", F.explode(F.sequence(*ends)))
    present = weather.select("station_code", day, F.hour("dt").alias("hour")).where(F.col("day").between(*ends)).groupBy(
        "station_code", "day").agg(F.count_distinct("hour").alias("hours"))
    # a request answers for the days before the one on which it was fetched
    start, end = F.greatest("start_date", ends[0]), F.least("end_date", ends[1], F.date_sub(F.col("fetched_at").cast("date"), 1))
    answered = payloads.where((F.col("status") == 200) & (start <= end)).select("station_code", F.explode(F.sequence(start, end)).alias("day")).distinct()
    missing = 24 - F.coalesce("hours", F.lit(0))
    open_days = days.join(present, ["station_code", "day"], "left").withColumn("missing", missing).where("missing > 0").join(
        answered, ["station_code", "day"], "left_anti")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station_code").orderBy("day")))
    return open_days.withColumn("run", run).groupBy("station_code", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum("missing").cast("bigint").alias("missing_hours")).drop("run")


# Reference SQL (DuckDB dialect), used by the tests.
MISSING_WEATHER_HOURS_SQL = """
WITH present AS (SELECT DISTINCT station_code, date_trunc('hour', dt) AS hr FROM weather_readings),
span AS (SELECT station_code, min(hr) AS lo, max(hr) AS hi FROM present GROUP BY 1),
expected AS (SELECT station_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hr FROM span)
SELECT e.station_code, e.hr FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.station_code = e.station_code AND p.hr = e.hr)
"""

UNIT_CONFLICTS_SQL = """
WITH u AS (SELECT pollutant, unit, count(*) AS n_rows, count(DISTINCT station_code) AS n_stations
           FROM air_readings WHERE unit IS NOT NULL GROUP BY 1, 2)
SELECT * FROM u WHERE pollutant IN (SELECT pollutant FROM u GROUP BY 1 HAVING count(*) > 1)
"""

STATION_NAME_VARIANTS_SQL = """
WITH s AS (SELECT station_code, station_name, count(*) AS n_rows, max(dt) AS last_dt
           FROM air_readings WHERE station_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE station_code IN (SELECT station_code FROM s GROUP BY 1 HAVING count(*) > 1)
"""

NEXT_WEATHER_REQUESTS_SQL = """
WITH d AS (SELECT station_code, CAST(day AS DATE) AS day
           FROM (SELECT station_code FROM weather_readings UNION SELECT station_code FROM weather_payloads),
                range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(day)),
o AS (SELECT d.*, 24 - (SELECT count(DISTINCT hour(w.dt)) FROM weather_readings w
                        WHERE w.station_code = d.station_code AND CAST(w.dt AS DATE) = d.day) AS missing
      FROM d WHERE NOT EXISTS (SELECT 1 FROM weather_payloads p WHERE p.station_code = d.station_code AND p.status = 200
                               AND d.day BETWEEN p.start_date AND p.end_date AND CAST(p.fetched_at AS DATE) > d.day)),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_code ORDER BY day) AS INTEGER) AS run FROM o WHERE missing > 0)
SELECT station_code, min(day) AS start_date, max(day) AS end_date, CAST(sum(missing) AS BIGINT) AS missing_hours
FROM r GROUP BY station_code, run
"""
