"""Validity flags, merged labels, the pollution rose and the load history on small rows and the smallest tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorflow.operators import labels, rose, validity
from sensorflow.plans import history, ingest
from sensorflow.plans import queries as q
from sensorflow.schemas import AIR_KEYS, AIR_SCHEMA, WEATHER_KEYS, WEATHER_SCHEMA
from sensorflow.session import setting
from sensorflow.sources.tables import read_table

T0 = datetime(2024, 2, 1)


def _air(spark, values, flag=None, pollutant="co", created=T0):
    return spark.createDataFrame([("S", "N", T0 + timedelta(hours=i), pollutant, v, None, flag, "AGENCY", created)
                                  for i, v in enumerate(values)], AIR_SCHEMA)


def _flags(spark, values, **kw):
    rows = validity.flag_air_readings(_air(spark, values, **kw)).orderBy("dt").collect()
    return [(r["valid_flag"], r["reason"]) for r in rows]


def test_flags(spark):
    nan, inf = float("nan"), float("inf")
    ok = [1.0, 2.0, 3.0, 4.0, 5.0]
    assert _flags(spark, [*ok, -1.0, nan, -inf, None, 99.0]) == [(1, None)] * 5 + [
        (0, "negative"), (0, "not_finite"), (0, "not_finite"), (None, None), (0, "outlier")]
    assert _flags(spark, [*ok, -1.0], pollutant="temp")[-1] == (1, None)
    assert _flags(spark, [*ok, 99.0], flag=1) == [(1, None)] * 6
    assert _flags(spark, [7.0]) == [(1, None)]
    assert _flags(spark, []) == []


def test_merged_labels_keep_the_latest_row(spark):
    later = T0 + timedelta(days=1)
    air = (_air(spark, [1.0, 2.0, 3.0], pollutant="pm2_5").unionByName(_air(spark, [4.0], pollutant="pm2.5", created=later))
           .unionByName(_air(spark, [5.0, 6.0], pollutant="PM2_5", created=None)).unionByName(_air(spark, [7.0], pollutant="__")))
    names = labels.common_labels(air)
    merged = labels.merge_label_variants(air, names)
    got = sorted((r["pollutant"], r["dt"].hour, r["value"], r["old_pollutant"]) for r in merged.collect())
    assert got == [("__", 0, 7.0, "__"), ("pm2_5", 0, 4.0, "pm2.5"), ("pm2_5", 1, 2.0, "pm2_5"), ("pm2_5", 2, 3.0, "pm2_5")]
    report = {r["old_pollutant"]: (r["rows_relabelled"], r["rows_given_up"]) for r in labels.relabel_report(names, merged).collect()}
    assert report == {"pm2_5": (0, 1), "pm2.5": (1, 0), "PM2_5": (0, 2)}
    again = merged.drop("old_pollutant")
    assert labels.common_labels(again).count() == 0


def test_rose_sectors(spark):
    """Two weather stations at one time, directions on the border between two points, calm air and a wrong direction."""
    winds = [(0, 11.25, 2.0), (0, 360.0, 4.0), (1, 348.75, 1.0), (2, 400.0, 0.0), (3, 400.0, 1.0), (4, None, 1.0)]
    weather = spark.createDataFrame([(f"M{i}", T0 + timedelta(hours=h), None, None, None, d, v, None, T0)
                                     for i, (h, d, v) in enumerate(winds)], WEATHER_SCHEMA)
    got = {r["sector"]: tuple(r)[3:] for r in rose.pollution_rose(_air(spark, [10.0, 20.0, 30.0, 40.0, 50.0]), weather).collect()}
    assert got == {"NNE": (1, 10.0, 2.0), "N": (2, 15.0, 2.5), "calm": (1, 30.0, 0.0)}


def test_load_history_equals_loads_in_turn(spark, sf0001):
    """A set of known keys, filled payload by payload, gives the same counts."""
    names = ("air_readings", "weather_readings", "air_exports", "latest_docs", "weather_payloads")
    air, weather, exports, docs, payloads = (read_table(spark, sf0001, n) for n in names)
    want = {}
    for stored, keys, parts in (
        (air, AIR_KEYS, [("export", "export_id", exports, ingest.air_candidates_from_exports),
                         ("latest", "doc_id", docs, ingest.air_candidates_from_latest)]),
        (weather, WEATHER_KEYS, [("weather", "payload_id", payloads, ingest.weather_candidates_from_payloads)]),
    ):
        known = set(map(tuple, stored.select(*keys).collect()))
        queue, rows = [], {}
        for source, id_column, table, parse in parts:
            queue += [(r["fetched_at"], source, r[id_column]) for r in table.select("fetched_at", id_column).collect()]
            for r in parse(table).select("load_order.id", "reason", *keys).collect():
                rows.setdefault((source, r["id"]), []).append((r["reason"], tuple(r)[2:]))
        for _, source, i in sorted(queue):
            own = rows.get((source, i), [])
            fine = [key for reason, key in own if reason is None]
            new = set(fine) - known
            want[source, i] = (len(fine), len(own) - len(fine), len(new), len(set(fine)) - len(new))
            known |= new
    got = history.load_history(air, weather, exports, docs, payloads).collect()
    assert {(r["source"], r["id"]): tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_common_labels_are_found_without_moving_all_readings(spark, sf0001):
    """Only readings of respelled pollutants are shuffled, however large Spark takes the list of labels to be."""
    air = read_table(spark, sf0001, "air_readings")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = labels.merge_label_variants(air, labels.common_labels(air))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2


def test_labels_are_folded_once_each_not_per_reading(spark, sf0001):
    plan = labels.common_labels(read_table(spark, sf0001, "air_readings"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.index("Aggregate")


def test_merge_and_report_look_up_labels_that_were_written_once(spark, sf0001, monkeypatch):
    read, merge, report = [], labels.merge_label_variants, labels.relabel_report
    monkeypatch.setattr(labels, "merge_label_variants", lambda air, names: read.extend(names.inputFiles()) or merge(air, names))
    monkeypatch.setattr(labels, "relabel_report", lambda names, merged: read.extend(names.inputFiles()) or report(names, merged))
    q.merge_label_variants(spark, sf0001)
    assert read and not [f for f in read if "air_readings" in f]


def test_labels_without_letters_and_missing_labels_stay(spark):
    nullable = "station_code string, station_name string, dt timestamp_ntz, pollutant string, value double, unit string, valid_flag tinyint, source string, created_at timestamp"
    air = spark.createDataFrame([("S", None, T0, p, float(i), None, None, None, None)
                                 for i, p in enumerate([None, None, "", "_", "--", "CO", "co"])], nullable)
    names = labels.common_labels(air)
    assert sorted(map(tuple, names.collect())) == [("CO", 1, "CO"), ("co", 1, "CO")]
    merged = [(r["old_pollutant"], r["pollutant"], r["value"]) for r in labels.merge_label_variants(air, names).collect()]
    assert sorted(merged, key=lambda r: r[2]) == [(None, None, 0.0), (None, None, 1.0), ("", "", 2.0), ("_", "_", 3.0), ("--", "--", 4.0), ("CO", "CO", 5.0)]
    assert labels.common_labels(air.where("false")).count() == 0
