"""Rewrite the air table with one unit for all concentrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASS_UNIT = "µg/m3"
# Grams per mole of the gases that are also reported in ppb or ppm; nox counts as no2.
MOLAR_MASS = {"o3": 48.00, "no2": 46.01, "nox": 46.01, "no": 30.01, "so2": 64.07, "co": 28.01, "co_": 28.01}
# Litres that a mole of gas fills at 25 °C and normal pressure.
MOLAR_VOLUME = 24.45
PPB = {"ppb": 1, "ppm": 1000}


def harmonize_units(air: DataFrame) -> DataFrame:
    """``air`` with gases in µg/m3 instead of ppb or ppm, and the stored unit as ``old_unit``.

    Spellings of µg/m3 become one.  Rows in any other unit, or in none, stay as they are.
    """
    read = F.translate(F.lower(F.regexp_replace("unit", r"(?U)\s", "")), "³μ", "3µ")
    mass = F.create_map(*(F.lit(x) for pair in MOLAR_MASS.items() for x in pair))[F.col("pollutant")]
    parts = F.create_map(*(F.lit(x) for pair in PPB.items() for x in pair))[read]
    gas = mass.isNotNull() & parts.isNotNull()
    return air.withColumns({
        "old_unit": F.col("unit"), "value": F.when(gas, F.col("value") * parts * mass / MOLAR_VOLUME).otherwise(F.col("value")),
        "unit": F.when(gas | (read == MASS_UNIT), MASS_UNIT).otherwise(F.col("unit"))})


def unit_report(harmonized: DataFrame) -> DataFrame:
    """Rows per pollutant and old unit, and whether they are in µg/m3 now."""
    now = F.coalesce(F.col("unit") == MASS_UNIT, F.lit(False))
    return harmonized.groupBy("pollutant", "old_unit").agg(F.count_if(now).alias("rows_in_mass_unit"), F.count_if(~now).alias("rows_left"))


# Reference SQL (DuckDB dialect), used by the tests.
HARMONIZE_UNITS_SQL = """
WITH m(pollutant, g) AS (VALUES ('o3', 48.0::DOUBLE), ('no2', 46.01), ('nox', 46.01), ('no', 30.01), ('so2', 64.07), ('co', 28.01), ('co_', 28.01)),
r AS (SELECT a.*, g, replace(replace(lower(regexp_replace(unit, '\\s', '', 'g')), '³', '3'), chr(956), chr(181)) AS u
      FROM air_readings a LEFT JOIN m USING (pollutant))
SELECT station_code, dt, pollutant,
       CASE WHEN g IS NOT NULL AND u = 'ppb' THEN value * g / 24.45 WHEN g IS NOT NULL AND u = 'ppm' THEN value * 1000 * g / 24.45
            ELSE value END AS value,
       CASE WHEN u = 'µg/m3' OR g IS NOT NULL AND u IN ('ppb', 'ppm') THEN 'µg/m3' ELSE unit END AS unit, unit AS old_unit
FROM r
"""
