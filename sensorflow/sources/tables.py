"""Read the stored and raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORED = ["air_readings", "weather_readings"]
BATCHES = ["air_incoming", "weather_incoming"]
PAYLOADS = ["air_exports", "latest_docs", "weather_payloads"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> None:
    """Register tables as temporary views under their own names, for SQL."""
    for name in names or STORED:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def spread(payloads: DataFrame) -> DataFrame:
    """Spread a raw payload table over the cluster's task slots before parsing it.

    Payload tables have few, large rows (one per downloaded file) that parsing
    multiplies into thousands of rows each.  When they arrive in fewer
    partitions than there are task slots (one row group holds many files),
    a round-robin repartition of the raw rows keeps every core busy; it moves
    the raw bytes once, which is small next to the parsed output.
    """
    slots = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() >= slots:
        return payloads
    return payloads.repartition(slots)
