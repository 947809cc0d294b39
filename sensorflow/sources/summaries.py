"""Stored daily quantile sketches of the air table, which answer questions about any period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null
from .store import PARTITION, TableStore

SERIES = ["station_code", "pollutant"]
# Size of a sketch: ranks are off by less than half a percent, for a day as for years.
SKETCH_SIZE = 800


class DailySketches:
    """One mergeable sketch per station, pollutant and day, in a folder for each day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def refresh(self, store: TableStore, days: list[date] | None = None) -> None:
        """Summarise all days of the stored table, or only those that a load touched.

        Only the months of these days are read, and only their folders are replaced.
        After a load, ``touched_days(store.changes(before, after))`` names them.
        """
        rows = store.read()
        if days is not None:
            if not days:
                return
            months = sorted({d.replace(day=1) for d in days})
            rows = rows.where(F.col(PARTITION).isin(months) & F.col("dt").cast("date").isin(days))
        value = finite_or_null(F.col("value"))
        # a day whose values are all missing keeps an empty summary, which replaces an older one
        made = rows.groupBy(*SERIES, F.col("dt").cast("date").alias("day")).agg(
            F.count(value).alias("n_values"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))
        (made.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path))

    def quantiles(self, first: date, last: date, ranks: dict[str, float]) -> DataFrame:
        """Per station and pollutant the number of values of a period (both days included) and its quantiles, from the sketches alone."""
        days = self.spark.read.parquet(self.path).where(F.col("day").between(F.lit(first), F.lit(last)) & (F.col("n_values") > 0))
        merged = days.groupBy(*SERIES).agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
        return merged.select(*SERIES, "n_values", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in ranks.items()))


def touched_days(rows: DataFrame) -> list[date]:
    """The calendar days of a batch or of a load's changes: at most as many as its time span has."""
    return [r[0] for r in rows.where("dt is not null").select(F.col("dt").cast("date")).distinct().collect()]
