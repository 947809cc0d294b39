"""Approximate queries stay within their error bounds; quality checks match brute-force versions."""

from __future__ import annotations

import math
import unicodedata
from datetime import datetime

import pytest

from sensorflow.plans import queries as q
from sensorflow.sources import exports
from sensorflow.sources.tables import read_table

from . import bruteforce as bf
from .compare import assert_rows
from .conftest import duck

FOLDERS = ["sf001", "odd"]


def _rank_ok(con, where: str, value: float, q_: float, slack: float) -> bool:
    n, below, at_or_below = con.execute(
        f"SELECT count(*), count(*) FILTER (WHERE value < ?), count(*) FILTER (WHERE value <= ?) "
        f"FROM air_readings WHERE value IS NOT NULL AND {where}", [value, value]
    ).fetchone()
    target = math.ceil(q_ * n)
    tol = slack * n
    return below + 1 <= target + tol and at_or_below >= target - tol


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_approx_station_counts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = {
        (p, m): (n, s) for p, m, n, s in duck(folder).execute(
            "SELECT pollutant, CAST(date_trunc('month', dt) AS DATE), count(*), count(DISTINCT station_code) "
            "FROM air_readings GROUP BY 1, 2").fetchall()
    }
    got = {(r["pollutant"], r["month"]): (r["n_rows"], r["n_stations"]) for r in q.approx_station_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (n, s) in exact.items():
        assert got[k][0] == n
        assert got[k][1] == s if s <= 10 else abs(got[k][1] - s) <= 0.05 * s


def test_station_sketch_exact_when_small_and_close_when_large(spark):
    """Built groups of 1..120 distinct codes (with copies, case and accent variants) and one of 20,000."""
    from sensorflow.operators import approx

    sizes = list(range(1, 121)) + [20_000]
    rows = []
    for i, n in enumerate(sizes):
        month_dt = datetime(2000 + i // 12, i % 12 + 1, 3, 4)
        codes = [f"S{k:05d}" for k in range(n - 2)] + ["é", "É"][: min(n, 2)]
        rows += [(month_dt, "pm10", c, 1.0) for c in codes]
        rows += [(month_dt, "pm10", codes[0], 2.0)] * 3
    air = spark.createDataFrame(rows, "dt timestamp, pollutant string, station_code string, value double").repartition(8)
    got = {(r["month"].year, r["month"].month): (r["n_rows"], r["n_stations"])
           for r in approx.approx_station_counts(air).collect()}
    assert len(got) == len(sizes)
    for i, n in enumerate(sizes):
        n_rows, n_stations = got[(2000 + i // 12, i % 12 + 1)]
        assert n_rows == n + 3
        if n <= 120:
            assert n_stations == n
        else:
            assert abs(n_stations - n) <= 0.05 * n


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_value_quantiles_within_rank_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    rows = q.pollutant_value_quantiles(spark, folder).collect()
    exact_n = dict(con.execute("SELECT pollutant, count(value) FROM air_readings GROUP BY 1 HAVING count(value) > 0").fetchall())
    assert {r["pollutant"] for r in rows} == set(exact_n)
    for r in rows:
        assert r["n_values"] == exact_n[r["pollutant"]]
        where = f"pollutant = '{r['pollutant']}'"
        assert _rank_ok(con, where, r["median"], 0.5, 0.01)
        assert _rank_ok(con, where, r["p95"], 0.95, 0.01)


def test_hourly_median_within_rank_error(spark, sf001):
    con = duck(sf001)
    rows = q.hourly_mean_approx(spark, sf001).collect()
    for r in rows[:300]:
        where = f"pollutant = 'pm2_5' AND date_trunc('hour', dt) = TIMESTAMP '{r['hr']}'"
        n = con.execute(f"SELECT count(*) FROM air_readings WHERE value IS NOT NULL AND {where}").fetchone()[0]
        assert r["n_values"] == n
        assert _rank_ok(con, where, r["median_value"], 0.5, 0.01 + 1.0 / n)


def _fold(s):
    return "".join(ch for ch in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(ch) and ch.isalnum())


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd", "sf0001"])
def test_label_variants(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    labels = duck(folder).execute("SELECT pollutant, count(*) FROM air_readings GROUP BY 1").fetchall()
    groups = {}
    for p, n in labels:
        groups.setdefault(_fold(p), []).append((p, n))
    exp = [(f, p, n, len(g)) for f, g in groups.items() if len(g) > 1 for p, n in g]
    assert_rows(q.pollutant_label_variants(spark, folder), ["folded", "pollutant", "n_rows", "n_labels"], exp)


def test_label_variants_spellings(spark):
    air = spark.createDataFrame(
        [("pm2.5",), ("pm2_5",), ("PM 2,5",), ("co_",), ("co",), ("mp10",), ("pm10",), ("ozônio",), ("ozonio",)],
        "pollutant string",
    )
    from sensorflow.operators.quality import pollutant_label_variants

    got = {r["pollutant"]: (r["folded"], r["n_labels"]) for r in pollutant_label_variants(air).collect()}
    assert got["pm2.5"] == ("pm25", 3) and got["co_"] == ("co", 2) and got["ozônio"] == ("ozonio", 2)
    assert "mp10" not in got and "pm10" not in got


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_header_layouts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    layouts = {}
    for e in read_table(spark, folder, "air_exports").collect():
        lines = bf.export_lines(bytes(e["body"]))
        rule, _tc, cols = bf.export_columns(lines)
        key = ";".join(c[2] for c in cols)
        n, first, r = layouts.get(key, (0, e["export_id"], rule))
        layouts[key] = (n + 1, min(first, e["export_id"]), rule)
    exp = [(k, r, n, f) for k, (n, f, r) in layouts.items()]
    assert_rows(q.header_layouts(spark, folder), ["layout", "time_rule", "n_exports", "first_export_id"], exp)


def test_export_body_duplicates(spark):
    body_a, body_b = "Data;Hora;O3\n01/02/2024;01:00;1\n", "Data;Hora;O3\n01/02/2024;02:00;1\n"
    rows = [(1, body_a, datetime(2024, 3, 2)), (2, body_b, datetime(2024, 3, 1)), (3, body_a, datetime(2024, 3, 1)),
            (4, body_a, datetime(2024, 3, 3)), (5, body_b, datetime(2024, 3, 1))]
    df = spark.createDataFrame(
        [(i, "S", "N", None, t, b.encode("latin-1")) for i, b, t in rows],
        "export_id bigint, station_code string, station_name string, file_name string, fetched_at timestamp_ntz, body binary",
    )
    got = sorted(tuple(r) for r in exports.export_body_duplicates(df).collect())
    assert got == [(1, 3, datetime(2024, 3, 2)), (4, 3, datetime(2024, 3, 3)), (5, 2, datetime(2024, 3, 1))]


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_quarantined_export_rows(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)

    def reason(code, name, pollutant, unit):
        if code is None:
            return "station_code_null"
        for label, v, lim in [("station_code_length", code, 20), ("station_name_length", name, 100),
                              ("pollutant_length", pollutant, 16), ("unit_length", unit, 16)]:
            if v is not None and len(v) > lim:
                return label
        return None

    exp = []
    for e in read_table(spark, folder, "air_exports").collect():
        rows, _ = bf.parse_export(e["export_id"], e["station_code"], e["station_name"], bytes(e["body"]))
        for r in rows:
            why = reason(r[3], r[4], r[6], r[8])
            if why:
                exp.append(("export", r[0], r[1] * 100000 + r[2], r[3], r[6], why))
    for d in read_table(spark, folder, "latest_docs").collect():
        for r in bf.latest_rows(d["doc_id"], d["station_code"], d["status"], d["body"]):
            why = reason(r[3], r[4], r[6], r[8])
            if why:
                exp.append(("latest", r[0], r[1] * 100000 + r[2], r[3], r[6], why))
    assert_rows(q.quarantined_export_rows(spark, folder), ["source", "id", "pos", "station_code", "pollutant", "reason"], exp)
