"""Turn files on disk (or any Hadoop file system) into payload tables.

Export CSV files, latest-readings JSON documents and weather JSON responses
are read with Spark's ``binaryFile`` source, one row per file, and shaped like
the payload tables, so the same parsers read each file by its own header.
The file's modification time stands for its fetch time, and a hash of its path
for its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, paths: str | list[str], pattern: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(paths)


def _id(path: Column) -> Column:
    return F.xxhash64(path)


def exports_from_files(spark: SparkSession, paths: str | list[str], station_code: str | Column = "",
                       station_name: str | Column | None = None, pattern: str | None = "*.csv") -> DataFrame:
    """An ``air_exports`` table from export files: one row per file, body kept as raw bytes."""
    f = _files(spark, paths, pattern)
    code = station_code if isinstance(station_code, Column) else F.lit(station_code)
    name = station_name if isinstance(station_name, Column) else F.lit(station_name).cast("string")
    return f.select(
        _id(F.col("path")).alias("export_id"), code.alias("station_code"), name.alias("station_name"),
        F.col("path").alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").alias("body"),
    )


def latest_docs_from_files(spark: SparkSession, paths: str | list[str], station_code: str | Column = "",
                           city: str | None = None, pattern: str | None = "*.json") -> DataFrame:
    """A ``latest_docs`` table from saved documents (taken as successful responses)."""
    f = _files(spark, paths, pattern)
    code = station_code if isinstance(station_code, Column) else F.lit(station_code)
    return f.select(
        _id(F.col("path")).alias("doc_id"), code.alias("station_code"), F.lit(city).cast("string").alias("city"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def weather_payloads_from_files(spark: SparkSession, paths: str | list[str], station_code: str | Column,
                                pattern: str | None = "*.json") -> DataFrame:
    """A ``weather_payloads`` table from saved responses of one station (taken as successful)."""
    f = _files(spark, paths, pattern)
    code = station_code if isinstance(station_code, Column) else F.lit(station_code)
    return f.select(
        _id(F.col("path")).alias("payload_id"), code.alias("station_code"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )
