"""Fetching and loading: each request once, errors recorded, and the latest request wins whenever its response comes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorflow.plans.downloads import fetch_and_load
from sensorflow.schemas import AIR_SCHEMA, WEATHER_SCHEMA
from sensorflow.session import run_dir
from sensorflow.sources.fetch import REQUEST, Landing, http_fetch
from sensorflow.sources.store import TableStore


def _export(*cells: str) -> bytes:
    """A made-up export with one line per hour from 01:00."""
    return ("Data;Hora;O3\n" + "".join(f"01/02/2024;{h:02}:00;{c}\n" for h, c in enumerate(cells, start=1))).encode("latin-1")


def _document(value: int) -> bytes:
    """A made-up document with one measurement at 01:00."""
    return ('{"results": [{"location": "N", "measurements": [{"parameter": "o3", "value": %d, "unit": null, '
            '"lastUpdated": "2024-02-01T01:00:00Z"}]}]}' % value).encode()


# url -> (status, body)
ANSWERS = {
    "old": (200, _export("1", "2", "3")), "new": (200, _export("11", "12")), "city": (200, _document(21)),
    "down": (500, b"<html>busy</html>"), "again": (200, _export("1", "2", "3")),
    "hours": (200, b'[{"data": "2024-02-01 01:00", "temp": 20}, {"data": "no time", "temp": 1}]'), "none": (204, b""),
}


def _requests(spark, rows):
    full = [(feed, i, datetime(2024, 3, day), url, "S1", None, None, None, None, None) for feed, i, day, url in rows]
    return spark.createDataFrame(full, REQUEST)


@pytest.fixture
def tables(spark):
    work = run_dir(spark, "test-downloads")
    return (Landing(spark, f"{work}/landing").create(),
            TableStore.air(spark, f"{work}/air").create(spark.createDataFrame([], AIR_SCHEMA)),
            TableStore.weather(spark, f"{work}/weather").create(spark.createDataFrame([], WEATHER_SCHEMA)))


@pytest.fixture
def step(spark):
    """The fetch step over ANSWERS, with the URLs that it was asked for."""
    asked = run_dir(spark, "test-asked")

    def answer(rows):
        rows.select("url").write.mode("append").parquet(asked)
        return http_fetch(lambda url, timeout: ANSWERS[url])(rows)

    return answer, lambda: sorted(r["url"] for r in spark.read.parquet(asked).collect())


def _values(air):
    return {r["dt"].hour: r["value"] for r in air.table().collect()}


def _report(df):
    return {(r["feed"], r["request_id"]): (r["status"], r["body_bytes"], r["rows_submitted"], r["rows_kept"]) for r in df.collect()}


def test_latest_request_wins_in_any_order_of_arrival(spark, tables, step):
    fetch, asked = step
    first = [("export", 2, 5, "new"), ("latest", 1, 5, "city"), ("weather", 1, 1, "hours"), ("weather", 2, 1, "none"), ("export", 9, 9, "down")]
    late = [("export", 1, 1, "old"), ("export", 3, 1, "again")]  # asked for earlier, answered later
    fetch_and_load(_requests(spark, first), *tables, fetch)
    assert _values(tables[1]) == {1: 21.0, 2: 12.0}  # of requests of one time, a document comes after an export
    report = fetch_and_load(_requests(spark, first + late), *tables, fetch)
    assert _values(tables[1]) == {1: 21.0, 2: 12.0, 3: 3.0}
    want = {
        ("export", 1): (200, len(ANSWERS["old"][1]), 3, 0), ("export", 3): (200, len(ANSWERS["old"][1]), 3, 1),
        ("export", 2): (200, len(ANSWERS["new"][1]), 2, 1), ("latest", 1): (200, len(ANSWERS["city"][1]), 1, 1),
        ("export", 9): (500, len(ANSWERS["down"][1]), 0, 0),
        ("weather", 1): (200, len(ANSWERS["hours"][1]), 1, 1), ("weather", 2): (204, 0, 0, 0),
    }
    assert _report(report) == want
    assert {r["error"] for r in report.where("feed = 'export' and request_id = 9").collect()} == {"status 500"}
    again = fetch_and_load(_requests(spark, first + late), *tables, fetch)  # nothing is fetched or changed
    assert _report(again) == want
    assert asked() == sorted(url for *_, url in first + late)


def test_a_failed_request_can_be_tried_again(spark, tables, step, monkeypatch):
    fetch, asked = step
    rows = _requests(spark, [("export", 9, 9, "down"), ("export", 2, 5, "new")])
    fetch_and_load(rows, *tables, fetch)
    monkeypatch.setitem(ANSWERS, "down", (200, _export("31")))
    report = fetch_and_load(rows, *tables, fetch, retry=True)
    assert _report(report)[("export", 9)] == (200, len(_export("31")), 1, 1)
    assert _values(tables[1]) == {1: 31.0, 2: 12.0} and asked() == ["down", "down", "new"]


def test_a_broken_off_load_is_made_up_for(spark, tables, step):
    landing, air, weather = tables
    landing.fetch(_requests(spark, [("export", 2, 5, "new")]), step[0])  # landed, but never loaded
    fetch_and_load(_requests(spark, []), *tables, step[0])
    assert _values(air) == {1: 11.0, 2: 12.0}
    assert landing.not_loaded().where(F.col("feed").isNotNull()).count() == 0
