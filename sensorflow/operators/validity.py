"""Judge stored air readings by their own station's usual range and fill empty validity flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["station_code", "pollutant", "unit"]
# Pollutant label whose values may be below zero.
SIGNED = "temp"
# How many quartile distances beyond the quartiles a value may lie, and the slack for rounding.
FENCE = 3
SLACK = 1e-6


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def quartiles(air: DataFrame) -> DataFrame:
    """Exact first and third quartile (q1, q3) of each series' finite values, interpolated linearly.

    Values are counted by slices of about one percent of their size.  The slice
    counts tell in which slice a quartile lies, so only the distinct values of
    those slices are put in order, and no series has to fit into one task.
    """
    magnitude = F.signum("value") * F.log1p(F.abs("value"))
    counted = air.where(_finite(F.col("value"))).groupBy(
        *SERIES, F.floor(magnitude * 100).alias("slice"), "value").agg(F.count("*").alias("n"))
    slices = counted.groupBy(*SERIES, "slice").agg(F.sum("n").alias("n"))
    series = Window.partitionBy(*SERIES)
    slices = slices.select(
        *SERIES, "slice", F.sum("n").over(series).alias("total"),
        (F.sum("n").over(series.orderBy("slice")) - F.col("n")).alias("before"), "n")
    # 0-based places of the values on both sides of each quartile
    places = F.array(*(F.struct(F.lit(q).alias("q"), (step(F.lit(q) * (F.col("total") - 1) / 4)).cast("bigint").alias("at"))
                       for q in (1, 3) for step in (F.floor, F.ceil)))
    wanted = slices.select(*SERIES, "slice", "before", "total", F.filter(
        places, lambda p: (p["at"] >= F.col("before")) & (p["at"] < F.col("before") + F.col("n"))).alias("places")
    ).where(F.size("places") > 0)
    in_series = [F.col(f"c.{k}").eqNullSafe(F.col(f"w.{k}")) for k in (*SERIES, "slice")]
    near = counted.alias("c").join(wanted.alias("w"), in_series).select("c.*", "before", "total", "places")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*SERIES, "slice").orderBy("value"))
    found = near.withColumn("upto", upto).select(*SERIES, "total", "value", F.explode(F.filter(
        "places", lambda p: (p["at"] < F.col("upto")) & (p["at"] >= F.col("upto") - F.col("n")))).alias("p"))

    def quartile(q: int) -> Column:
        low, high = (f(F.when(F.col("p.q") == q, F.col("value"))) for f in (F.min, F.max))
        return low + (high - low) * (F.lit(q) * (F.first("total") - 1) % 4 / 4)

    return found.groupBy(*SERIES).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))


def flag_air_readings(air: DataFrame) -> DataFrame:
    """``air`` with empty ``valid_flag`` filled, and the ``reason`` of each new 0.

    Set flags stay.  A missing value stays unflagged.  Other values are invalid
    (0) if 'not_finite', 'negative' (but for temperatures) or an 'outlier' of
    their station, pollutant and unit: three quartile distances beyond the
    quartiles.  The rest are valid (1).
    """
    known = quartiles(air).alias("k")
    rows = air.alias("a").join(known, [F.col(f"a.{k}").eqNullSafe(F.col(f"k.{k}")) for k in SERIES], "left")
    value, reach = F.col("value"), FENCE * (F.col("q3") - F.col("q1")) + SLACK
    reason = F.when(F.col("valid_flag").isNull() & value.isNotNull(), F.when(~_finite(value), "not_finite")
                    .when((value < 0) & (F.col("a.pollutant") != SIGNED), "negative")
                    .when((value < F.col("q1") - reach) | (value > F.col("q3") + reach), "outlier"))
    return rows.select("a.*", reason.alias("reason")).withColumn(
        "valid_flag", F.coalesce("valid_flag", F.when(F.col("value").isNotNull(), F.col("reason").isNull().cast("tinyint"))))


def flag_report(flagged: DataFrame) -> DataFrame:
    """Rows per pollutant, flag and reason."""
    return flagged.groupBy("pollutant", "valid_flag", "reason").agg(F.count("*").alias("n_rows"))


# Reference SQL (DuckDB dialect), used by the tests.
FLAG_AIR_READINGS_SQL = """
WITH q AS (SELECT station_code, pollutant, unit, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM air_readings WHERE isfinite(value) GROUP BY ALL),
r AS (SELECT a.*, CASE WHEN a.valid_flag IS NOT NULL OR value IS NULL THEN NULL
                       WHEN NOT isfinite(value) THEN 'not_finite'
                       WHEN value < 0 AND a.pollutant <> 'temp' THEN 'negative'
                       WHEN value < q1 - 3 * (q3 - q1) - 1e-6 OR value > q3 + 3 * (q3 - q1) + 1e-6 THEN 'outlier' END AS reason
      FROM air_readings a LEFT JOIN q ON a.station_code = q.station_code AND a.pollutant = q.pollutant
                                     AND a.unit IS NOT DISTINCT FROM q.unit)
SELECT station_code, dt, pollutant, value,
       CASE WHEN valid_flag IS NOT NULL THEN valid_flag WHEN value IS NOT NULL THEN (reason IS NULL)::TINYINT END AS valid_flag,
       reason
FROM r
"""
