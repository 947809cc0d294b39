"""Tell whether a station's levels rise or fall over the years, by how much and how surely."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..functions.numbers import finite_or_null


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Probability that a standard normal variable is at least this far from zero."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))


def pollutant_trend(air: DataFrame) -> DataFrame:
    """Seasonal Mann-Kendall test and median yearly slope of the monthly means, per station and pollutant.

    A month is only compared with the same month of other years, so the
    seasons cancel out.  Series without such a pair are left out.
    """
    series = ["station_code", "pollutant"]
    v = finite_or_null(F.col("value"))
    months = air.select(*series, F.year("dt").alias("year"), F.month("dt").alias("month"), v.alias("v")).where("v is not null").groupBy(
        *series, "year", "month").agg(F.round(F.avg("v"), 6).alias("x"))
    # a month of a series has one value per year: pairs stay within one small array
    years = months.groupBy(*series, "month").agg(F.sort_array(F.collect_list(F.struct("year", "x"))).alias("xs"))
    pairs = F.flatten(F.transform("xs", lambda a: F.transform(
        F.filter("xs", lambda b: b["year"] > a["year"]), lambda b: F.struct((b["x"] - a["x"]).alias("rise"), (b["year"] - a["year"]).alias("years")))))
    n = F.size("xs")

    def spread(c):
        return c * (c - 1) * (2 * c + 5)

    values = F.transform("xs", lambda a: a["x"])
    ties = F.aggregate(F.transform(F.array_distinct(values), lambda x: F.size(F.filter(values, lambda y: y == x))), F.lit(0), lambda s, t: s + spread(t))
    per_month = years.select(*series, pairs.alias("pairs"), ((spread(n) - ties) / 18).alias("variance"))
    variance = per_month.groupBy(*series).agg(F.sum("variance").alias("variance"))
    tested = per_month.select(*series, F.inline("pairs")).groupBy(*series).agg(
        F.count("*").alias("n_pairs"), F.median(F.col("rise") / F.col("years")).alias("slope"), F.sum(F.signum("rise")).alias("s"))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.abs("s") - 1) / F.sqrt("variance"))
    return tested.join(variance, series).select(*series, "n_pairs", "slope", _two_sided(z).alias("p_value"))
