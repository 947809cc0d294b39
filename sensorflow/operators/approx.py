"""Approximate distinct counts and quantiles, sized for very large tables.

``hll_sketch_agg`` keeps a fixed-size DataSketches HyperLogLog sketch per group
and ``percentile_approx`` a bounded Greenwald-Khanna summary, both merged across
partitions, so memory per group does not grow with the data.  While a group
holds few distinct values the HLL sketch keeps one 26-bit hash per value
instead of registers, so small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import hour_of, month_of
from .joins import pollutant_rows

# log2 of the distinct-count sketch's register count: 2^14 registers, about
# 0.8% relative standard error, at most 16 KiB per group.
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_station_counts(air: DataFrame) -> DataFrame:
    """Per pollutant and month: exact rows and an approximate count of distinct stations."""
    return air.groupBy("pollutant", month_of(F.col("dt")).alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station_code", DISTINCT_LG_K)).alias("n_stations"),
    )


def pollutant_value_quantiles(air: DataFrame) -> DataFrame:
    """Per pollutant label: non-NULL value count, approximate median and 95th percentile."""
    q = F.percentile_approx("value", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = air.where(F.col("value").isNotNull()).groupBy("pollutant").agg(
        F.count("*").alias("n_values"), q.alias("_q")
    )
    return agg.select("pollutant", "n_values", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))


def hourly_mean_approx(air: DataFrame, pollutant: str = "pm2_5") -> DataFrame:
    """Approximate median of one pollutant per calendar hour, robust to outliers."""
    rows = pollutant_rows(air, pollutant).where(F.col("value").isNotNull())
    return rows.groupBy(hour_of(F.col("dt")).alias("hr")).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median_value"),
    )
