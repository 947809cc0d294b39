"""Mean pollutant level by wind direction, to see from where pollution arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Compass points clockwise from north, 22.5 degrees apart.
POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
CALM = "calm"


def pollution_rose(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Per air station, pollutant and wind sector: pairs of simultaneous readings, mean value and mean wind speed.

    Every reading is paired with every weather row of its time.  Weather rows
    are first summed per time and sector, so the join gives at most one row per
    sector for a reading, however many weather stations there are.
    """
    inf = F.lit(float("inf"))
    speed, direction = F.col("wind_vel_mps"), F.col("wind_dir_deg")
    point = F.floor(direction / 22.5 + 0.5).cast("int") % len(POINTS)
    sector = F.when(speed == 0, CALM).when(
        (speed > 0) & (speed < inf) & direction.between(0, 360), F.element_at(F.array(*map(F.lit, POINTS)), point + 1))
    wind = weather.withColumn("sector", sector).where("sector is not null").groupBy("dt", "sector").agg(
        F.count("*").alias("n"), F.sum("wind_vel_mps").alias("speed"))
    # NaN sorts above infinity
    rows = air.where((F.col("value") > -inf) & (F.col("value") < inf)).select("station_code", "pollutant", "dt", "value")
    return rows.join(wind, "dt").groupBy("station_code", "pollutant", "sector").agg(
        F.sum("n").alias("n_pairs"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        (F.sum("speed") / F.sum("n")).alias("mean_wind"))


# Reference SQL (DuckDB dialect), used by the tests.
POLLUTION_ROSE_SQL = """
SELECT a.station_code, a.pollutant,
       CASE WHEN w.wind_vel_mps = 0 THEN 'calm' ELSE
         string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')[
           CAST(floor(w.wind_dir_deg / 22.5 + 0.5) AS INT) % 16 + 1] END AS sector,
       count(*) AS n_pairs, avg(a.value) AS mean_value, avg(w.wind_vel_mps) AS mean_wind
FROM air_readings a JOIN weather_readings w USING (dt)
WHERE isfinite(a.value) AND isfinite(w.wind_vel_mps)
  AND (w.wind_vel_mps = 0 OR (w.wind_vel_mps > 0 AND w.wind_dir_deg BETWEEN 0 AND 360))
GROUP BY 1, 2, 3
"""
