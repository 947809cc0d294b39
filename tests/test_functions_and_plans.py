"""Cleaning functions on odd input, plan properties, and independence from partitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from sensorflow import session
from sensorflow.functions import numbers, text, times
from sensorflow.operators import dedupe
from sensorflow.sources.tables import read_table


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_time_patterns(spark):
    vals = ["01/02/2024 01:00", "1/2/2024 1:00:05", "31/02/2024 01:00", "01/02/2024 24:00", " 01/02/2024 01:00",
            "2024-02-01", "2024-02-01 03:00", "2024-02-01T03:00", "junk", None]
    assert _one(spark, times.parse_day_first, vals) == [
        datetime(2024, 2, 1, 1), datetime(2024, 2, 1, 1, 0, 5), None, None, None, None, None, None, None, None]
    assert _one(spark, times.parse_iso_then_month_first, vals) == [
        datetime(2024, 1, 2, 1), datetime(2024, 1, 2, 1, 0, 5), None, None, None,
        datetime(2024, 2, 1), datetime(2024, 2, 1, 3), None, None, None]
    offs = ["2024-02-01T03:00:00+00:00", "2024-02-01T03:00:00Z", "2024-02-01T03:00:00-03:00",
            "2024-02-01T03:00:59.9Z", "2024-02-01", "2024-13-01T03:00:00Z", None]
    assert _one(spark, times.parse_iso_offset, offs) == [
        datetime(2024, 2, 1, 3), datetime(2024, 2, 1, 3), datetime(2024, 2, 1, 3), datetime(2024, 2, 1, 3, 0, 59),
        None, None, None]


def test_hour_bucket_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2018-11-04 00:30 fell in a daylight-saving gap in this zone; a zone-less hour must not move.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = _one(spark, times.hour_of, [datetime(2018, 11, 4, 0, 30)], "timestamp_ntz")
        assert got == [datetime(2018, 11, 4, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers(spark):
    vals = ["1.234,5", "12.5", "-3,2", "+7", "", "n/d", "--", "<LQ", "1d", "0x1p3", "NaN", "Infinity", " 5", None]
    assert _one(spark, numbers.decimal_comma_number, vals) == [
        1234.5, 125.0, -3.2, 7.0, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, numbers.plain_number, ["21.5", "21,5", "1e5", ".5", "5."]) == [21.5, None, None, None, None]


def test_text(spark):
    raw = ["  CO (ppm) ", "\tPM2_5(µg/m3) ", "NO2()", "(x)", "Estação"]
    names = _one(spark, text.header_name, raw)
    assert names == ["co_(ppm)", "pm2_5(µg/m3)", "no2()", "(x)", "estação"]
    assert _one(spark, lambda c: text.label_before_unit(text.header_name(c)), raw) == ["co_", "pm2_5", "no2", "", "estação"]
    assert _one(spark, lambda c: text.unit_in_parens(text.header_name(c)), raw) == ["ppm", "µg/m3", None, "x", None]
    assert _one(spark, text.normalize_label, [" PM10\t", "Ozônio", None]) == ["pm10", "ozônio", None]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    incoming = read_table(spark, sf001, "air_incoming")
    one = sorted(map(tuple, dedupe.dedupe_air_batch(incoming.coalesce(1)).collect()))
    many = sorted(map(tuple, dedupe.dedupe_air_batch(incoming.repartition(7)).collect()))
    assert one == many


def test_work_folders_are_listed(spark):
    paths = [session.run_dir(spark, "first"), session.run_dir(spark, "second")]
    assert session.run_dirs()[-2:] == paths and len(set(paths)) == 2
