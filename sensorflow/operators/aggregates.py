"""Counts, date ranges, rankings and hourly, daily and monthly summaries.

All are grouped aggregates that Spark computes in two phases (partial on the
map side, final after the shuffle), so a hot station or pollutant is
pre-aggregated before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import day_of, hour_of, month_of
from .joins import pollutant_rows

TABLE_NAMES = ("air_readings", "weather_readings")


def union_table_counts(air: DataFrame, weather: DataFrame) -> DataFrame:
    """The row count of each stored table as a labelled list."""
    return air.agg(F.lit(TABLE_NAMES[0]).alias("table_name"), F.count("*").alias("n")).unionByName(
        weather.agg(F.lit(TABLE_NAMES[1]).alias("table_name"), F.count("*").alias("n"))
    )


def table_counts(air: DataFrame, weather: DataFrame) -> DataFrame:
    """One row with a count column per table."""
    labelled = union_table_counts(air, weather)
    return labelled.agg(*[
        F.coalesce(F.sum(F.when(F.col("table_name") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(t)
        for t in TABLE_NAMES
    ])


def date_ranges(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Earliest and latest dt of each table; NULL for an empty table."""
    def rng(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table_name"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))

    return rng(air, TABLE_NAMES[0]).unionByName(rng(weather, TABLE_NAMES[1]))


def date_ranges_transposed(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Date ranges with one row per statistic and one column per table, as in the report file."""
    long = date_ranges(air, weather).select(
        "table_name",
        F.inline(F.array(
            F.struct(F.lit("first_dt").alias("stat"), F.col("first_dt").alias("v")),
            F.struct(F.lit("last_dt").alias("stat"), F.col("last_dt").alias("v")),
        )),
    )
    return long.groupBy("stat").agg(*[F.max(F.when(F.col("table_name") == t, F.col("v"))).alias(t) for t in TABLE_NAMES])


def pollutant_overview(air: DataFrame) -> DataFrame:
    """Per pollutant label: all rows and the mean of non-NULL values, most frequent first."""
    return air.groupBy("pollutant").agg(F.count("*").alias("n"), F.avg("value").alias("avg_value")).orderBy(
        F.desc("n"), "pollutant"
    )


def top_pollutants(air: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` labels with the most rows, ties broken by label (a top-k report)."""
    return air.groupBy("pollutant").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "pollutant").limit(k)


def hourly_mean(air: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Mean of one pollutant per calendar hour over all stations, in time order."""
    rows = pollutant_rows(air, pollutant)
    return rows.groupBy(hour_of(F.col("dt")).alias("hr")).agg(F.avg("value").alias("avg_value")).orderBy("hr")


def hourly_mean_by_station(air: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Mean of one pollutant per station and calendar hour, with the row count."""
    rows = pollutant_rows(air, pollutant)
    return rows.groupBy("station_code", hour_of(F.col("dt")).alias("hr")).agg(
        F.count("*").alias("n_rows"), F.avg("value").alias("avg_value")
    )


def daily_pollutant_stats(air: DataFrame) -> DataFrame:
    """Per station, pollutant and day: rows, values, mean, minimum and maximum."""
    return air.groupBy("station_code", "pollutant", day_of(F.col("dt")).alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def monthly_coverage(air: DataFrame) -> DataFrame:
    """Per station, pollutant and month: rows, rows with a value, distinct hours, first and last time.

    A month's hours are marked in the bits of twelve numbers, which combine
    before the only shuffle; no distinct set is held per group.
    """
    hour = (F.dayofmonth("dt") - 1) * 24 + F.hour("dt")
    marked = [f"hours_{k}" for k in range(12)]
    bits = [F.bit_or(F.when(F.shiftright("hour", 6) == k, F.expr("shiftleft(1L, hour % 64)"))).alias(name)
            for k, name in enumerate(marked)]
    months = air.withColumn("hour", hour).groupBy("station_code", "pollutant", month_of(F.col("dt")).alias("month")).agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_values"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), *bits,
    )
    n_hours = sum((F.coalesce(F.bit_count(c), F.lit(0)) for c in marked), F.lit(0))
    return months.select("station_code", "pollutant", "month", "n_rows", "n_values", n_hours.cast("bigint").alias("n_hours"),
                         "first_dt", "last_dt")


def coverage_rollup(air: DataFrame) -> DataFrame:
    """Rows and values per month, station, pollutant and unit, with subtotals up to the whole table.

    ``level`` tells how many of these columns a row sums over, from the last
    one on: 0 is the finest, 4 the total.  It keeps readings without a unit
    apart from the subtotal over all units.  The table is scanned and reduced once.
    """
    parts = ["month", "station_code", "pollutant", "unit"]
    finest = air.withColumn("month", month_of(F.col("dt"))).groupBy(*parts).agg(F.count("*").alias("n"), F.count("value").alias("v"))
    return finest.rollup(*parts).agg(
        F.bit_count(F.grouping_id()).alias("level"), F.sum("n").alias("n_rows"), F.sum("v").alias("n_values"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests as an
# independent statement of what each query returns.
TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM air_readings) AS air_readings,
       (SELECT count(*) FROM weather_readings) AS weather_readings
"""

UNION_TABLE_COUNTS_SQL = """
SELECT 'air_readings' AS table_name, count(*) AS n FROM air_readings
UNION ALL
SELECT 'weather_readings' AS table_name, count(*) AS n FROM weather_readings
"""

DATE_RANGES_SQL = """
SELECT 'air_readings' AS table_name, min(dt) AS first_dt, max(dt) AS last_dt FROM air_readings
UNION ALL
SELECT 'weather_readings', min(dt), max(dt) FROM weather_readings
"""

DATE_RANGES_TRANSPOSED_SQL = """
SELECT 'first_dt' AS stat, (SELECT min(dt) FROM air_readings) AS air_readings,
       (SELECT min(dt) FROM weather_readings) AS weather_readings
UNION ALL
SELECT 'last_dt', (SELECT max(dt) FROM air_readings), (SELECT max(dt) FROM weather_readings)
"""

POLLUTANT_OVERVIEW_SQL = """
SELECT pollutant, count(*) AS n, avg(value) AS avg_value
FROM air_readings GROUP BY pollutant ORDER BY n DESC, pollutant
"""

TOP_POLLUTANTS_SQL = """
SELECT pollutant, count(*) AS n FROM air_readings GROUP BY pollutant ORDER BY n DESC, pollutant LIMIT 10
"""

HOURLY_MEAN_SQL = """
SELECT date_trunc('hour', dt) AS hr, avg(value) AS avg_value
FROM air_readings WHERE pollutant = 'pm2_5' GROUP BY 1 ORDER BY 1
"""

HOURLY_MEAN_BY_STATION_SQL = """
SELECT station_code, date_trunc('hour', dt) AS hr, count(*) AS n_rows, avg(value) AS avg_value
FROM air_readings WHERE pollutant = 'pm2_5' GROUP BY 1, 2
"""

DAILY_POLLUTANT_STATS_SQL = """
SELECT station_code, pollutant, CAST(dt AS DATE) AS day, count(*) AS n_rows, count(value) AS n_values,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM air_readings GROUP BY 1, 2, 3
"""

MONTHLY_COVERAGE_SQL = """
SELECT station_code, pollutant, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS n_rows,
       count(value) AS n_values, count(DISTINCT date_trunc('hour', dt)) AS n_hours,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM air_readings GROUP BY 1, 2, 3
"""

COVERAGE_ROLLUP_SQL = """
SELECT month, station_code, pollutant, unit,
       bit_count(grouping_id(month, station_code, pollutant, unit)) AS level, count(*) AS n_rows, count(value) AS n_values
FROM (SELECT *, CAST(date_trunc('month', dt) AS DATE) AS month FROM air_readings)
GROUP BY ROLLUP (month, station_code, pollutant, unit)
"""
