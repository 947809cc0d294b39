"""Full loads equal an independent SQL merge of the parsed rows into the stored table."""

from __future__ import annotations

import os
import tempfile

import pytest

from sensorflow.plans import queries as q
from sensorflow.sources import exports, latest
from sensorflow.sources.tables import read_table

from .compare import assert_rows
from .conftest import duck

AIR_OUT = ["station_code", "station_name", "dt", "pollutant", "value", "unit", "valid_flag", "source"]
WX_OUT = ["station_code", "dt", "temp_c", "umid_pct", "press_hpa", "wind_dir_deg", "wind_vel_mps", "rain_mm"]

AIR_MERGE_SQL = """
WITH inc AS (
  SELECT * FROM read_parquet('{rows}')
  WHERE station_code IS NOT NULL AND length(station_code) <= 20 AND coalesce(length(station_name) <= 100, true)
    AND length(pollutant) <= 16 AND coalesce(length(unit) <= 16, true)),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code, dt, pollutant
                                             ORDER BY fetched_at DESC, id DESC, p1 DESC, p2 DESC) AS rn FROM inc)
  WHERE rn = 1)
SELECT coalesce(s.station_code, l.station_code) AS station_code,
       CASE WHEN l.station_code IS NOT NULL THEN l.station_name ELSE s.station_name END AS station_name,
       coalesce(s.dt, l.dt) AS dt, coalesce(s.pollutant, l.pollutant) AS pollutant,
       CASE WHEN l.station_code IS NOT NULL THEN l.value ELSE s.value END AS value,
       CASE WHEN l.station_code IS NOT NULL THEN l.unit ELSE s.unit END AS unit,
       CASE WHEN s.station_code IS NOT NULL THEN s.valid_flag END AS valid_flag,
       CASE WHEN s.station_code IS NOT NULL THEN s.source ELSE 'AGENCY' END AS source
FROM air_readings s FULL OUTER JOIN last l USING (station_code, dt, pollutant)
"""

WX_MERGE_SQL = """
WITH inc AS (SELECT * FROM read_parquet('{rows}') WHERE length(station_code) <= 10),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code, dt
                                             ORDER BY fetched_at DESC, payload_id DESC, record_pos DESC) AS rn FROM inc)
  WHERE rn = 1)
SELECT coalesce(s.station_code, l.station_code) AS station_code, coalesce(s.dt, l.dt) AS dt,
  CASE WHEN l.station_code IS NOT NULL THEN l.temp_c ELSE s.temp_c END AS temp_c,
  CASE WHEN l.station_code IS NOT NULL THEN l.umid_pct ELSE s.umid_pct END AS umid_pct,
  CASE WHEN l.station_code IS NOT NULL THEN l.press_hpa ELSE s.press_hpa END AS press_hpa,
  CASE WHEN l.station_code IS NOT NULL THEN l.wind_dir_deg ELSE s.wind_dir_deg END AS wind_dir_deg,
  CASE WHEN l.station_code IS NOT NULL THEN l.wind_vel_mps ELSE s.wind_vel_mps END AS wind_vel_mps,
  CASE WHEN l.station_code IS NOT NULL THEN l.rain_mm ELSE s.rain_mm END AS rain_mm
FROM weather_readings s FULL OUTER JOIN last l USING (station_code, dt)
"""


def _land(df, name):
    path = os.path.join(tempfile.mkdtemp(prefix="sensorflow-rows-"), name)
    df.coalesce(1).write.parquet(path)
    return f"{path}/*.parquet"


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ingest_air_exports(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = exports.parse_air_exports(read_table(spark, folder, "air_exports")).selectExpr(
        "station_code", "station_name", "dt", "pollutant", "value", "unit", "fetched_at",
        "export_id AS id", "column_no AS p1", "line_no AS p2")
    exp = duck(folder).execute(AIR_MERGE_SQL.format(rows=_land(rows, "rows"))).fetchall()
    assert_rows(q.ingest_air_exports(spark, folder).select(*AIR_OUT), AIR_OUT, exp)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_ingest_air_latest(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = latest.parse_latest_docs(read_table(spark, folder, "latest_docs")).selectExpr(
        "station_code", "station_name", "dt", "pollutant", "value", "unit", "fetched_at",
        "doc_id AS id", "location_pos AS p1", "measurement_pos AS p2")
    exp = duck(folder).execute(AIR_MERGE_SQL.format(rows=_land(rows, "rows"))).fetchall()
    assert_rows(q.ingest_air_latest(spark, folder).select(*AIR_OUT), AIR_OUT, exp)
