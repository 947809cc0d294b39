"""The Spark payload parsers agree with plain-Python brute-force parsers on every payload."""

from __future__ import annotations

import pytest

from sensorflow.plans import queries as q
from sensorflow.sources.tables import read_table

from . import bruteforce as bf
from .compare import assert_rows

FOLDERS = ["sf001", "odd"]


def _exports(spark, folder):
    return read_table(spark, folder, "air_exports").select("export_id", "station_code", "station_name", "body").collect()


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_parse_air_exports(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows, unparsed = [], []
    for e in _exports(spark, folder):
        r, u = bf.parse_export(e["export_id"], e["station_code"], e["station_name"], bytes(e["body"]))
        rows += r
        unparsed += u
    cols = ["export_id", "line_no", "column_no", "station_code", "station_name", "dt", "pollutant", "value", "unit"]
    assert_rows(q.parse_air_exports(spark, folder), cols, rows)
    assert_rows(q.unparsed_export_lines(spark, folder), ["export_id", "line_no", "time_text"], unparsed)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_export_cells_and_headers(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    cells, heads, counts = [], [], []
    for e in _exports(spark, folder):
        lines = bf.export_lines(bytes(e["body"]))
        for ln, line in enumerate(lines):
            cells += [(e["export_id"], ln, cn, c) for cn, c in enumerate(line.split(";"))]
        _rule, _tc, cols = bf.export_columns(lines)
        heads += [(e["export_id"], *c) for c in cols]
        rows, unparsed = bf.parse_export(e["export_id"], e["station_code"], e["station_name"], bytes(e["body"]))
        n_poll = sum(1 for c in cols if c[3] == "pollutant")
        data = max(len(lines) - 1, 0)
        counts.append((e["export_id"], data, len(unparsed), n_poll, (data - len(unparsed)) * n_poll,
                       sum(1 for r in rows if r[7] is None)))
    assert_rows(q.scan_air_export_cells(spark, folder), ["export_id", "line_no", "column_no", "cell"], cells)
    assert_rows(q.normalize_headers(spark, folder),
                ["export_id", "column_no", "raw_name", "name", "role", "pollutant", "unit"], heads)
    assert_rows(q.export_load_counts(spark, folder),
                ["export_id", "data_lines", "dropped_lines", "pollutant_columns", "rows_submitted", "null_values"], counts)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_latest_docs(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    docs = read_table(spark, folder, "latest_docs").collect()
    flat, rows = [], []
    for d in docs:
        flat += [t[:8] for t in bf.latest_flat(d["doc_id"], d["station_code"], d["status"], d["body"])]
        rows += bf.latest_rows(d["doc_id"], d["station_code"], d["status"], d["body"])
    assert_rows(q.flatten_measurements(spark, folder),
                ["doc_id", "location_pos", "measurement_pos", "location", "parameter", "value_text", "unit",
                 "last_updated"], flat)
    assert_rows(q.parse_latest_docs(spark, folder),
                ["doc_id", "location_pos", "measurement_pos", "station_code", "station_name", "dt", "pollutant",
                 "value", "unit"], rows)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_latest_counts_and_locations(spark, request, folder_fixture):
    import json

    folder = request.getfixturevalue(folder_fixture)
    docs = read_table(spark, folder, "latest_docs").collect()
    counts, locs = [], []
    for d in docs:
        js = None
        if d["status"] == 200:
            try:
                js = json.loads(d["body"])
            except ValueError:
                js = None
            if not isinstance(js, dict):
                js = None
        error = "http_status" if d["status"] != 200 else ("not_json" if js is None else None)
        results = (js or {}).get("results") or []
        for pos, loc in enumerate(results):
            ms = loc.get("measurements")
            locs.append((d["doc_id"], pos, loc.get("location"), None if ms is None else len(ms)))
        rows = bf.latest_rows(d["doc_id"], d["station_code"], d["status"], d["body"])
        n_meas = sum(len(loc.get("measurements") or []) for loc in results)
        counts.append((d["doc_id"], d["status"], error, len(results), n_meas, len(rows),
                       sum(1 for r in rows if r[7] is None)))
    assert_rows(q.scan_latest_docs(spark, folder), ["doc_id", "location_pos", "location", "n_measurements"], locs)
    assert_rows(q.latest_load_counts(spark, folder),
                ["doc_id", "status", "error", "locations", "measurements", "rows_submitted", "null_values"], counts)
