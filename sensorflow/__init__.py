"""sensorflow: air-quality and weather sensor time series on Spark.

The package loads raw pollutant exports, nested latest-readings documents and
hourly weather payloads into two keyed tables, keeps them current with
idempotent batch and streaming upserts, and answers coverage, ranking,
time-series and correlation questions over them.  Every function takes and
returns Spark DataFrames; I/O lives in ``sources`` and ``plans``.
"""

__all__ = ["schemas", "session"]
