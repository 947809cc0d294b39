"""Jobs leave their reports, quarantined rows and load figures in the output folder."""

from __future__ import annotations

import tempfile

import pytest

from sensorflow.plans import queries as q
from sensorflow.sources.reports import write_csv_report

from .compare import assert_rows


@pytest.fixture
def out():
    return f"{tempfile.mkdtemp(prefix='sensorflow-test-')}/out"


@pytest.mark.parametrize("job", [q.table_counts, q.date_ranges_transposed, q.pollutant_overview, q.hourly_mean])
def test_report_holds_the_result(spark, sf0001, out, job):
    df = job(spark, sf0001, out=out)
    written = spark.read.schema(df.schema).option("header", True).csv(out)
    assert_rows(written, df.columns, [tuple(r) for r in df.collect()])


@pytest.mark.parametrize("job", [q.conform_air_rows, q.conform_weather_rows])
def test_quarantine_and_outcomes(spark, sf001, out, job):
    rows = job(spark, sf001, out=out)
    counts = {r["outcome"]: int(r["count"]) for r in spark.read.option("header", True).csv(f"{out}/outcomes").collect()}
    assert counts == {r["outcome"]: r["count"] for r in rows.groupBy("outcome").count().collect()}
    held = spark.read.parquet(f"{out}/quarantine")
    want = rows.where("outcome = 'quarantined'").select("seq", "reason")
    assert_rows(held.select("seq", "reason"), ["seq", "reason"], [tuple(r) for r in want.collect()])


def test_load_report(spark, sf0001, out):
    table = q.upsert_air(spark, sf0001, out=out)
    got = spark.read.option("header", True).csv(f"{out}/load_report").first().asDict()
    want = q.upsert_air_summary(spark, sf0001).first()
    assert int(got["rows_total"]) == table.count() == want["rows_total"]
    for column in ("rows_submitted", "rows_quarantined", "rows_inserted", "rows_updated"):
        assert int(got[column]) == want[column]


def test_report_listings(spark, sf0001):
    for job, n in ((q.write_report_files, 3), (q.profile_report, 7)):
        files = job(spark, sf0001)
        assert files.columns == ["report", "path", "written"] and files.count() == n
        for r in files.collect():
            assert r["written"] and spark.read.text(r["path"]).count() > 0
    overview = next(r["path"] for r in files.collect() if r["report"] == "02_pollutant_overview")
    assert spark.read.option("header", True).csv(overview).count() == q.pollutant_overview(spark, sf0001).count()


def test_sql_over_the_tables(spark, sf0001):
    mean = q.query_tables(spark, sf0001)
    assert_rows(mean, ["hr", "avg_value"], [tuple(r) for r in q.hourly_mean(spark, sf0001).collect()])
    n = q.query_tables(spark, sf0001, "SELECT count(*) AS n FROM air_readings WHERE pollutant = :p", {"p": "none' OR '1'='1"})
    assert n.first()["n"] == 0


def test_growing_reports_are_compressed(spark, tmp_path):
    """Pairs for the chart are written by many tasks as gzip files; small reports stay plain."""
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    for single, ending in ((False, ".csv.gz"), (True, ".csv")):
        write_csv_report(rows, f"{tmp_path}/{single}", single_file=single)
        assert {"".join(p.suffixes) for p in (tmp_path / str(single)).glob("part-*")} == {ending}
        assert sorted(map(tuple, spark.read.csv(f"{tmp_path}/{single}", header=True).collect())) == [("1", "a"), ("2", "b")]
