"""Validate incoming rows against the stored tables' rules before anything is written.

Keyless rows are dropped, rows that break a NOT NULL or length rule are
quarantined with the first broken rule as their reason, and the rest pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import finite_or_null, is_nonfinite
from ..functions.text import normalize_label
from ..schemas import AIR_LIMITS, WEATHER_MEASURES, WEATHER_STATION_LIMIT


def _too_long(c: Column, limit: int) -> Column:
    return F.coalesce(F.length(c) > limit, F.lit(False))


def air_limit_reason(station_code: Column, station_name: Column, pollutant: Column, unit: Column) -> Column:
    """The first air-table rule a row breaks, or NULL.  Lengths count characters."""
    return (
        F.when(station_code.isNull(), F.lit("station_code_null"))
        .when(_too_long(station_code, AIR_LIMITS["station_code"]), F.lit("station_code_length"))
        .when(_too_long(station_name, AIR_LIMITS["station_name"]), F.lit("station_name_length"))
        .when(_too_long(pollutant, AIR_LIMITS["pollutant"]), F.lit("pollutant_length"))
        .when(_too_long(unit, AIR_LIMITS["unit"]), F.lit("unit_length"))
    )


def conform_air(incoming: DataFrame) -> DataFrame:
    """Incoming air rows with the pollutant normalised and an ``outcome`` and ``reason`` added."""
    df = incoming.withColumn("pollutant", normalize_label(F.col("pollutant")))
    drop = F.when(F.col("dt").isNull(), F.lit("dt_null")).when(F.col("pollutant").isNull(), F.lit("pollutant_null"))
    quarantine = air_limit_reason(F.col("station_code"), F.col("station_name"), F.col("pollutant"), F.col("unit"))
    df = df.withColumn("_drop", drop).withColumn("_quarantine", quarantine)
    return df.withColumn(
        "outcome",
        F.when(F.col("_drop").isNotNull(), F.lit("dropped"))
        .when(F.col("_quarantine").isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("ok")),
    ).withColumn("reason", F.coalesce("_drop", "_quarantine")).drop("_drop", "_quarantine")


def conform_air_rows(incoming: DataFrame) -> DataFrame:
    """Per incoming air row: seq, outcome and reason."""
    return conform_air(incoming).select("seq", "outcome", "reason")


def conform_weather(incoming: DataFrame) -> DataFrame:
    """Incoming weather rows with non-finite measures nulled, their count, an outcome and a reason."""
    nonfinite = sum((is_nonfinite(F.col(m)).cast("int") for m in WEATHER_MEASURES), F.lit(0))
    df = incoming.withColumn("nonfinite", nonfinite.cast("int"))
    df = df.select(
        *[finite_or_null(F.col(c)).alias(c) if c in WEATHER_MEASURES else F.col(c) for c in df.columns]
    )
    reason = (
        F.when(F.col("dt").isNull(), F.lit("dt_null"))
        .when(F.col("station_code").isNull(), F.lit("station_code_null"))
        .when(_too_long(F.col("station_code"), WEATHER_STATION_LIMIT), F.lit("station_code_length"))
    )
    outcome = (
        F.when(F.col("dt").isNull(), F.lit("dropped"))
        .when(reason.isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("reason", reason).withColumn("outcome", outcome)


def conform_weather_rows(incoming: DataFrame) -> DataFrame:
    """Per incoming weather row: seq, outcome, reason and the number of non-finite measures."""
    return conform_weather(incoming).select("seq", "outcome", "reason", "nonfinite")


def outcome_counts(conformed: DataFrame) -> DataFrame:
    """Rows per outcome, the report made before a batch is written."""
    return conformed.groupBy("outcome").count()


def quarantined_payload_rows(export_rows: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Parsed export and document rows that break an air column limit, with the first broken rule.

    ``export_rows`` are rows of the export parser, ``latest_rows`` rows of the
    document parser; positions combine line and column (or location and
    measurement) into one number.
    """
    def limits(df: DataFrame) -> Column:
        return air_limit_reason(F.col("station_code"), F.col("station_name"), F.col("pollutant"), F.col("unit"))

    ex = export_rows.select(
        F.lit("export").alias("source"), F.col("export_id").cast("bigint").alias("id"),
        (F.col("line_no").cast("bigint") * 100000 + F.col("column_no")).alias("pos"),
        "station_code", "pollutant", limits(export_rows).alias("reason"),
    )
    la = latest_rows.select(
        F.lit("latest").alias("source"), F.col("doc_id").cast("bigint").alias("id"),
        (F.col("location_pos").cast("bigint") * 100000 + F.col("measurement_pos")).alias("pos"),
        "station_code", "pollutant", limits(latest_rows).alias("reason"),
    )
    return ex.unionByName(la).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect), used by the tests.
CONFORM_AIR_ROWS_SQL = """
WITH n AS (SELECT *, lower(regexp_replace(pollutant, '^\\s+|\\s+$', '', 'g')) AS p FROM air_incoming)
SELECT seq,
  CASE WHEN dt IS NULL OR p IS NULL THEN 'dropped'
       WHEN station_code IS NULL OR length(station_code) > 20 OR length(station_name) > 100
            OR length(p) > 16 OR length(unit) > 16 THEN 'quarantined'
       ELSE 'ok' END AS outcome,
  CASE WHEN dt IS NULL THEN 'dt_null' WHEN p IS NULL THEN 'pollutant_null'
       WHEN station_code IS NULL THEN 'station_code_null'
       WHEN length(station_code) > 20 THEN 'station_code_length'
       WHEN length(station_name) > 100 THEN 'station_name_length'
       WHEN length(p) > 16 THEN 'pollutant_length'
       WHEN length(unit) > 16 THEN 'unit_length' END AS reason
FROM n
"""

CONFORM_WEATHER_ROWS_SQL = """
SELECT seq,
  CASE WHEN dt IS NULL THEN 'dropped'
       WHEN station_code IS NULL OR length(station_code) > 10 THEN 'quarantined' ELSE 'ok' END AS outcome,
  CASE WHEN dt IS NULL THEN 'dt_null' WHEN station_code IS NULL THEN 'station_code_null'
       WHEN length(station_code) > 10 THEN 'station_code_length' END AS reason,
  CAST((coalesce(isnan(temp_c) OR isinf(temp_c), false))::INT + (coalesce(isnan(umid_pct) OR isinf(umid_pct), false))::INT
     + (coalesce(isnan(press_hpa) OR isinf(press_hpa), false))::INT
     + (coalesce(isnan(wind_dir_deg) OR isinf(wind_dir_deg), false))::INT
     + (coalesce(isnan(wind_vel_mps) OR isinf(wind_vel_mps), false))::INT
     + (coalesce(isnan(rain_mm) OR isinf(rain_mm), false))::INT AS INTEGER) AS nonfinite
FROM weather_incoming
"""
