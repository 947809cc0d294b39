"""Collapse repeated keys of a batch: the latest arrival wins.

``max_by`` is a partial aggregate, so repeats of a hot key are combined on the
map side before the shuffle and never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import AIR_KEYS, AIR_REPLACED, WEATHER_KEYS, WEATHER_MEASURES
from .conform import conform_air, conform_weather


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``, that order, and the row count."""
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), order).alias("_v"),
        F.max(order).alias("load_order"),
        F.count("*").alias("n_rows"),
    )
    return agg.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], "load_order", "n_rows")


def seq_order(seq: Column) -> Column:
    """Arrival order of a batch row given by its sequence number."""
    return F.struct(
        F.lit(None).cast("timestamp_ntz").alias("t"),
        F.lit(None).cast("string").alias("feed"),
        seq.cast("bigint").alias("id"),
        F.lit(0).cast("bigint").alias("p1"),
        F.lit(0).cast("bigint").alias("p2"),
        F.lit(None).cast("string").alias("stream"),
    )


def ok_air_rows(incoming: DataFrame) -> DataFrame:
    """Incoming air rows that pass validation, pollutant normalised."""
    return conform_air(incoming).where(F.col("outcome") == "ok")


def dedupe_air(incoming: DataFrame) -> DataFrame:
    """The air batch collapsed to one row per key, with ``seq`` and ``load_order`` of the winner."""
    ok = ok_air_rows(incoming)
    out = latest_per_key(ok, AIR_KEYS, ["seq", *AIR_REPLACED], seq_order(F.col("seq")))
    return out


def dedupe_air_batch(incoming: DataFrame) -> DataFrame:
    """One row per air key: the highest seq gives seq, station_name, value and unit."""
    return dedupe_air(incoming).select(*AIR_KEYS, "seq", *AIR_REPLACED, "n_rows")


def dedupe_weather(incoming: DataFrame) -> DataFrame:
    """The weather batch collapsed to one row per station and hour, non-finite measures nulled."""
    ok = conform_weather(incoming).where(F.col("outcome") == "ok")
    return latest_per_key(ok, WEATHER_KEYS, ["seq", *WEATHER_MEASURES], seq_order(F.col("seq")))


def dedupe_weather_batch(incoming: DataFrame) -> DataFrame:
    """One row per (station_code, dt): the highest seq gives seq and all six measures."""
    return dedupe_weather(incoming).select(*WEATHER_KEYS, "seq", *WEATHER_MEASURES, "n_rows")


def repeated_batch_keys(incoming: DataFrame) -> DataFrame:
    """Air keys that arrive more than once, and whether the repeats disagree (NULL equals NULL)."""
    ok = ok_air_rows(incoming)
    vals = F.struct(*AIR_REPLACED)
    agg = ok.groupBy(*AIR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min(vals).alias("_lo"),
        F.max(vals).alias("_hi"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        *AIR_KEYS, "n_rows", "first_seq", "last_seq", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differ")
    )


# Reference SQL (DuckDB dialect), used by the tests; row_number states the
# last-arrival rule independently of max_by.
_OK_AIR_SQL = """
SELECT seq, station_code, station_name, dt, lower(regexp_replace(pollutant, '^\\s+|\\s+$', '', 'g')) AS pollutant,
       value, unit
FROM air_incoming
WHERE dt IS NOT NULL AND pollutant IS NOT NULL AND station_code IS NOT NULL AND length(station_code) <= 20
  AND coalesce(length(station_name) <= 100, true)
  AND length(lower(regexp_replace(pollutant, '^\\s+|\\s+$', '', 'g'))) <= 16
  AND coalesce(length(unit) <= 16, true)
"""

DEDUPE_AIR_BATCH_SQL = f"""
WITH ok AS ({_OK_AIR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_code, dt, pollutant ORDER BY seq DESC) AS rn,
             count(*) OVER (PARTITION BY station_code, dt, pollutant) AS n_rows FROM ok)
SELECT station_code, dt, pollutant, seq, station_name, value, unit, n_rows FROM r WHERE rn = 1
"""

DEDUPE_WEATHER_BATCH_SQL = """
WITH ok AS (
  SELECT seq, station_code, dt,
    CASE WHEN isnan(temp_c) OR isinf(temp_c) THEN NULL ELSE temp_c END AS temp_c,
    CASE WHEN isnan(umid_pct) OR isinf(umid_pct) THEN NULL ELSE umid_pct END AS umid_pct,
    CASE WHEN isnan(press_hpa) OR isinf(press_hpa) THEN NULL ELSE press_hpa END AS press_hpa,
    CASE WHEN isnan(wind_dir_deg) OR isinf(wind_dir_deg) THEN NULL ELSE wind_dir_deg END AS wind_dir_deg,
    CASE WHEN isnan(wind_vel_mps) OR isinf(wind_vel_mps) THEN NULL ELSE wind_vel_mps END AS wind_vel_mps,
    CASE WHEN isnan(rain_mm) OR isinf(rain_mm) THEN NULL ELSE rain_mm END AS rain_mm
  FROM weather_incoming WHERE dt IS NOT NULL AND station_code IS NOT NULL AND length(station_code) <= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY station_code, dt ORDER BY seq DESC) AS rn,
             count(*) OVER (PARTITION BY station_code, dt) AS n_rows FROM ok)
SELECT station_code, dt, seq, temp_c, umid_pct, press_hpa, wind_dir_deg, wind_vel_mps, rain_mm, n_rows
FROM r WHERE rn = 1
"""

REPEATED_BATCH_KEYS_SQL = f"""
WITH ok AS ({_OK_AIR_SQL})
SELECT station_code, dt, pollutant, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT (station_name, value, unit)) > 1 AS differ
FROM ok GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
