"""Keyed upserts into the month-partitioned store, and streaming loads that must equal them."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.merge import ORDER_TYPE
from sensorflow.plans import ingest
from sensorflow.plans import queries as q
from sensorflow.schemas import AIR_SCHEMA
from sensorflow.session import setting
from sensorflow.sources.store import TableStore
from sensorflow.sources.tables import read_table
from sensorflow.streaming import ingest_stream as st

T0 = datetime(2024, 1, 5, 12, 0, 0)
INCOMING_SCHEMA = "seq bigint, station_code string, station_name string, dt timestamp_ntz, pollutant string, value double, unit string"


def _work():
    return tempfile.mkdtemp(prefix="sensorflow-test-")


def _files_of(store):
    """The current data files of each month (and station bucket)."""
    out = {}
    for f in store.read().inputFiles():
        folder = f.partition("/load=")[2].partition("/")[2].rpartition("/")[0]
        out.setdefault(folder, set()).add(f)
    return out


def _stored(spark):
    rows = [
        ("S1", "Old", datetime(2024, 2, 1, 1), "co", 10.0, "ppm", 1, "MANUAL", T0),
        ("S1", "Keep", datetime(2024, 2, 1, 2), "co", 5.0, "ppm", None, "AGENCY", T0),
        ("S1", "Other month", datetime(2024, 1, 1, 2), "co", 7.0, "ppm", None, "AGENCY", T0),
    ]
    return spark.createDataFrame(rows, AIR_SCHEMA)


def test_upsert_rules(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    incoming = spark.createDataFrame([
        (1, "S1", "New", datetime(2024, 2, 1, 1), "CO ", None, "ppb"),      # update: NULL overwrites, flag kept
        (2, "S1", "Fresh", datetime(2024, 2, 1, 3), "co", 3.0, None),       # new key
        (3, "S1", "x", None, "co", 1.0, None),                               # no time: dropped
        (4, "S1", "x", datetime(2024, 2, 1, 4), "a" * 17, 1.0, None),        # 17 characters: quarantined
    ], INCOMING_SCHEMA)
    rep = ingest.load_air_batch(store, incoming)
    assert (rep.rows_submitted, rep.rows_inserted, rep.rows_updated, rep.rows_quarantined, rep.rows_total) == (2, 1, 1, 1, 4)
    got = {(r["dt"].hour, r["dt"].month): r for r in store.table().collect()}
    upd = got[(1, 2)]
    assert (upd["station_name"], upd["value"], upd["unit"], upd["valid_flag"], upd["source"]) == ("New", None, "ppb", 1, "MANUAL")
    assert upd["created_at"].replace(tzinfo=None) == T0
    new = got[(3, 2)]
    assert (new["station_name"], new["value"], new["valid_flag"], new["source"]) == ("Fresh", 3.0, None, "AGENCY")
    assert got[(2, 2)]["value"] == 5.0 and got[(2, 1)]["value"] == 7.0
    assert spark.read.parquet(store.quarantine_path()).count() == 1

    before = sorted(map(tuple, store.table().collect()))
    ingest.load_air_batch(store, incoming)                    # replay
    assert sorted(map(tuple, store.table().collect())) == before
    ingest.load_air_batch(store, incoming.limit(0))           # empty batch
    assert sorted(map(tuple, store.table().collect())) == before


def test_only_touched_months_are_rewritten(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    before = _files_of(store)
    incoming = spark.createDataFrame([(1, "S1", "N", datetime(2024, 2, 1, 1), "co", 1.0, "ppm")], INCOMING_SCHEMA)
    rep = ingest.load_air_batch(store, incoming)
    assert rep.rows_updated == 1
    after = _files_of(store)
    assert after["month=2024-01-01"] == before["month=2024-01-01"]
    assert after["month=2024-02-01"].isdisjoint(before["month=2024-02-01"])
    assert [f.split("/")[-1] for f in store.superseded()] == ["month=2024-02-01"]
    assert store.read(0).where("value = 10").count() == 1  # the version before is still whole


def test_failed_publish_leaves_the_table(spark, monkeypatch):
    """A load that dies after writing its months changes nothing, and can run again."""
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    before = sorted(map(tuple, store.table().collect()))

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(store, "_publish", fail)
        ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    assert sorted(map(tuple, store.table().collect())) == before
    ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    assert _value(store) == 2.5


def test_many_months_and_buckets(spark):
    """24 months by 16 station buckets: planning a load must not grow with a predicate per partition."""
    rows = spark.range(24 * 600).select(
        F.concat(F.lit("S"), F.col("id") % 600).alias("station_code"), F.lit("N").alias("station_name"),
        F.expr("cast(add_months(date'2023-01-15', cast(id div 600 as int)) as timestamp_ntz)").alias("dt"),
        F.lit("co").alias("pollutant"), F.lit(1.0).alias("value"), F.lit("ppm").alias("unit"),
        F.lit(None).cast("tinyint").alias("valid_flag"), F.lit("AGENCY").alias("source"), F.lit(T0).alias("created_at"))
    store = TableStore.air(spark, f"{_work()}/air", station_buckets=16).create(rows)
    report = ingest.load_air_batch(store, rows.select(F.monotonically_increasing_id().alias("seq"), *AIR_SCHEMA.names[:6])
                                   .withColumn("value", F.lit(2.0)))
    assert (report.rows_updated, report.rows_inserted, report.rows_total) == (14400, 0, 14400)
    assert store.table().agg(F.sum("value")).first()[0] == 28800.0


def test_empty_store_takes_rows(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark).limit(0))
    assert (store.count(), store.table().count()) == (0, 0)
    assert ingest.load_air_batch(store, _reading(spark, 1, 2.5)).rows_total == 1


def _reading(spark, seq, value):
    return spark.createDataFrame([(seq, "S1", "N", datetime(2024, 2, 1, 1), "co", value, "ppm")], INCOMING_SCHEMA)


def _value(store):
    return store.table().where(F.col("dt") == datetime(2024, 2, 1, 1)).first()["value"]


def test_late_micro_batch_of_a_stream_loses(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    for seq, value in ((9, 9.0), (5, 5.0)):
        ingest.load_candidates(store, ingest.air_candidates_from_batch(_reading(spark, seq, value)), "air_readings", "s1")
    assert _value(store) == 9.0


def test_later_load_wins_whatever_its_order(spark):
    """A restarted seq, and a batch after a stream, replace what is stored."""
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    ingest.load_air_batch(store, _reading(spark, 500, 1.5))
    ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    assert _value(store) == 2.5
    ingest.load_candidates(store, ingest.air_candidates_from_batch(_reading(spark, 900, 3.5)), "air_readings", "s1")
    ingest.load_air_batch(store, _reading(spark, 2, 4.5))
    assert _value(store) == 4.5


def test_older_document_loaded_later_wins(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    body = ('{"results": [{"location": "L", "measurements": [{"parameter": "co", "value": %s, "unit": "ppm", '
            '"lastUpdated": "2024-02-01T01:00:00+00:00"}]}]}')
    schema = "doc_id bigint, station_code string, fetched_at timestamp_ntz, status int, body string"
    for day, value in ((3, 7.5), (2, 8.5)):
        ingest.load_air_latest(store, spark.createDataFrame([(1, "S1", datetime(2024, 2, day), 200, body % value)], schema))
    assert _value(store) == 8.5


def test_replayed_micro_batch_keeps_one_quarantined_row(spark):
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    bad = spark.createDataFrame([(4, "S1", "x", datetime(2024, 2, 1, 4), "a" * 17, 1.0, None)], INCOMING_SCHEMA)
    for _ in range(2):
        ingest.load_candidates(store, ingest.air_candidates_from_batch(bad), "air_readings", "s1", "s1-0")
    assert spark.read.parquet(store.quarantine_path()).count() == 1


def _without_created(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def test_air_batch_stream_equals_batch_upsert(spark, sf0001):
    work = _work()
    incoming = read_table(spark, sf0001, "air_incoming")
    landing = f"{work}/landing"
    # Land the batch as several files, latest rows first, so micro-batches arrive out of order.
    for i, part in enumerate([(900, 10**12), (600, 900), (300, 600), (-1, 300)]):
        chunk = incoming.where((F.col("seq") % 1000 > part[0]) & (F.col("seq") % 1000 <= part[1]))
        chunk.coalesce(1).write.parquet(f"{landing}/part{i}")
    store = TableStore.air(spark, f"{work}/air").create(read_table(spark, sf0001, "air_readings"))
    stream = st.read_landed(spark, f"{landing}/*", incoming.schema, max_files_per_trigger=1)
    qry = st.stream_air_incoming(stream, store, f"{work}/ckpt")
    qry.awaitTermination()
    assert qry.exception() is None
    expected = _without_created(q.upsert_air(spark, sf0001))
    assert _without_created(store.table()) == expected
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = st.stream_air_incoming(st.read_landed(spark, f"{landing}/*", incoming.schema, 1), store, f"{work}/ckpt")
    again.awaitTermination()
    assert _without_created(store.table()) == expected


@pytest.mark.parametrize("limit", [None, "-1"])
def test_store_upsert_equals_lazy_merge(spark, sf001, limit):
    """The store's merge equals the lazy merge with the batch broadcast (default limit) and without (-1)."""
    from sensorflow.operators.merge import upsert_air

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        if limit is not None:
            spark.conf.set(key, limit)
        lazy = upsert_air(read_table(spark, sf001, "air_readings"), read_table(spark, sf001, "air_incoming"))
        assert _without_created(q.upsert_air(spark, sf001)) == _without_created(lazy)
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_merge_equals_full_outer_join(spark, request, folder_fixture):
    """The keyed merge, with and without broadcasting, and a plain full outer join give the same rows and actions, stale arrivals included."""
    from sensorflow.operators.dedupe import dedupe_air
    from sensorflow.operators.merge import air_defaults, merge_keyed, with_order
    from sensorflow.schemas import AIR_KEYS, AIR_REPLACED

    folder = request.getfixturevalue(folder_fixture)
    batch = dedupe_air(read_table(spark, folder, "air_incoming"))
    batch = batch.withColumn("load_order", F.col("load_order").withField("stream", F.lit("s1")))
    # Half of the stored rows carry a recent arrival order, so some incoming rows lose as stale.
    order = F.struct(F.lit(datetime(2100, 1, 1)).cast("timestamp_ntz").alias("t"), F.lit(None).cast("string").alias("feed"), F.lit(0).cast("bigint").alias("id"),
                     F.lit(0).cast("bigint").alias("p1"), F.lit(0).cast("bigint").alias("p2"), F.lit("s1").alias("stream"))
    stored = with_order(read_table(spark, folder, "air_readings").dropDuplicates(AIR_KEYS))
    stored = stored.withColumn("load_order", F.when(F.xxhash64("station_code", "dt") % 2 == 0, order))
    load_time = F.lit(datetime(2024, 6, 1)).cast("timestamp")

    def rows(limit):
        spark.conf.set(key, limit)
        df = merge_keyed(stored, batch, AIR_KEYS, AIR_REPLACED, air_defaults(load_time))
        return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c != "load_order"]).collect()), key=repr)

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        got, want = rows("10MB"), rows("-1")
    finally:
        spark.conf.set(key, before)
    assert got == want
    s, n = stored.alias("s"), batch.alias("n")
    late = F.coalesce(F.col("n.load_order") < F.col("s.load_order"), F.lit(False))
    action = (F.when(F.col("s.dt").isNull(), "inserted").when(F.col("n.dt").isNull(), "unchanged")
              .when(late, "stale").otherwise("updated"))
    value = F.when(action.isin("inserted", "updated"), F.col("n.value")).otherwise(F.col("s.value"))
    plain = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in AIR_KEYS], "full_outer").select(
        *(F.coalesce(f"s.{k}", f"n.{k}") for k in AIR_KEYS), value, action)
    assert sorted(((*r[:3], r[4], r[-1]) for r in want), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert {r[-1] for r in want} >= {"inserted", "updated", "stale", "unchanged"}


def test_stream_hourly_mean_equals_batch(spark, sf0001):
    from sensorflow.operators.aggregates import hourly_mean

    series = q.stream_hourly_mean(spark, sf0001)
    table = q.upsert_air(spark, sf0001)
    exp = [(r["hr"], None if r["avg_value"] is None else round(r["avg_value"], 9)) for r in hourly_mean(table).collect()]
    got = [(r["hr"], None if r["avg_value"] is None else round(r["avg_value"], 9)) for r in series.collect()]
    assert got == exp


def test_export_and_weather_streams_equal_batch_loads(spark, sf0001):
    assert _without_created(q.stream_air_exports(spark, sf0001)) == _without_created(q.ingest_air_exports(spark, sf0001))
    assert _without_created(q.stream_weather_payloads(spark, sf0001)) == _without_created(q.ingest_weather(spark, sf0001))
    assert _without_created(q.stream_latest_docs(spark, sf0001)) == _without_created(q.ingest_air_latest(spark, sf0001))
    assert _without_created(q.stream_weather_incoming(spark, sf0001)) == _without_created(q.upsert_weather(spark, sf0001))


def test_refresh_report_and_second_run(spark, sf0001):
    work = _work()
    air = TableStore.air(spark, f"{work}/air").create(read_table(spark, sf0001, "air_readings"))
    wx = TableStore.weather(spark, f"{work}/wx").create(read_table(spark, sf0001, "weather_readings"))
    inputs = [read_table(spark, sf0001, n) for n in ("air_exports", "latest_docs", "weather_payloads")]
    first = {r["table_name"]: r for r in ingest.refresh(air, wx, *inputs).collect()}
    second = {r["table_name"]: r for r in ingest.refresh(air, wx, *inputs).collect()}
    for t in ("air_readings", "weather_readings"):
        assert second[t]["rows_inserted"] == 0
        assert second[t]["rows_total"] == first[t]["rows_total"]
        assert first[t]["rows_total"] >= first[t]["rows_inserted"]


def test_create_keeps_one_row_per_key(spark):
    copies = _stored(spark).unionByName(_stored(spark))
    store = TableStore.air(spark, f"{_work()}/air").create(copies, has_copies=True)
    assert store.table().count() == 3


def test_refresh_on_an_interval(spark, sf0001):
    work = _work()
    air = TableStore.air(spark, f"{work}/air").create(read_table(spark, sf0001, "air_readings"))
    wx = TableStore.weather(spark, f"{work}/wx").create(read_table(spark, sf0001, "weather_readings"))

    def inputs():
        return tuple(read_table(spark, sf0001, n) for n in ("air_exports", "latest_docs", "weather_payloads"))

    reports = ingest.run_refresh_every(air, wx, inputs, interval_minutes=0.001, runs=2)
    assert len(reports) == 2
    second = {r["table_name"]: r["rows_inserted"] for r in reports[1].collect()}
    assert second == {"air_readings": 0, "weather_readings": 0}


def test_station_buckets_rewrite_only_touched_buckets(spark, sf0001):
    base = read_table(spark, sf0001, "air_readings")
    bucketed = TableStore.air(spark, f"{_work()}/air", station_buckets=4).create(base)
    plain = TableStore.air(spark, f"{_work()}/air", station_buckets=1).create(base)
    row = base.orderBy("dt").first()
    before = _files_of(bucketed)
    fix = spark.createDataFrame([(1, row["station_code"], "Fixed", row["dt"], row["pollutant"], 1.5, "ppm")],
                                INCOMING_SCHEMA)
    ingest.load_air_batch(bucketed, fix)
    ingest.load_air_batch(plain, fix)
    after = _files_of(bucketed)
    changed = [folder for folder in before if before[folder] != after[folder]]
    assert after.keys() == before.keys()
    assert len(changed) == 1 and changed[0].startswith(f"month={row['dt'].strftime('%Y-%m')}-01/")
    assert _without_created(bucketed.table()) == _without_created(plain.table())


def test_merge_shuffles_stored_rows_once(spark):
    """A batch too large to broadcast must not send the stored rows around for every join."""
    from sensorflow.operators.merge import merge_air, with_order

    stored = _stored(spark)
    batch = with_order(stored)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = merge_air(stored, batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_create_writes_rows_where_they_are(spark):
    """A new store takes rows from every task as they come, without bringing each month together first."""
    rows = spark.range(0, 4, 1, 4).select(
        F.concat(F.lit("S"), "id").alias("station_code"), F.lit("N").alias("station_name"), F.lit(datetime(2024, 2, 1)).cast("timestamp_ntz").alias("dt"),
        F.lit("co").alias("pollutant"), F.lit(1.0).alias("value"), F.lit("ppm").alias("unit"),
        F.lit(None).cast("tinyint").alias("valid_flag"), F.lit("AGENCY").alias("source"), F.lit(T0).alias("created_at"))
    store = TableStore.air(spark, f"{_work()}/air").create(rows)
    assert len(_files_of(store)["month=2024-02-01"]) == 4
    assert store.count() == 4


@pytest.mark.parametrize("buckets", [1, 3])
def test_create_does_not_read_its_rows_again(spark, monkeypatch, buckets):
    """The rows are counted and their months listed while they are written: the written files aren't looked up."""
    write = TableStore._write
    monkeypatch.setattr(TableStore, "_write", lambda self, rows: f"not-{write(self, rows)}")
    store = TableStore.air(spark, f"{_work()}/air", station_buckets=buckets).create(_stored(spark))
    assert store.count() == 3
    assert sorted(str(p["month"]) for p in store._state(0)) == ["2024-01-01", "2024-02-01"]
    assert all((p["station_bucket"] is None) == (buckets == 1) for p in store._state(0))


def test_a_load_counts_its_rows_while_staging_them(spark, monkeypatch):
    """Counts and touched months don't come from reading staged rows again: here, reading them finds none."""
    store, stage = TableStore.air(spark, f"{_work()}/air").create(_stored(spark)), TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda self, rows, folder: stage(self, rows, folder).where("false"))
    report = ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    assert (report.rows_submitted, report.rows_quarantined, report.rows_inserted, report.rows_total) == (1, 0, 0, 3)
    assert store.upsert(_reading(spark, 1, 2.5).drop("seq")
                        .withColumn("load_order", F.lit(None).cast(ORDER_TYPE))).months_rewritten == ["2024-02-01"]


def test_changes_list_only_what_a_load_brought(spark):
    """Rows of a rewritten month that no load brought are not looked up in the old version."""
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    before = store.version()
    ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    changes = store.changes(before, store.version())
    assert [(r["change"], r["new_value"]) for r in changes.collect()] == [("updated", 2.5)]
    assert "isnotnull(load_order" in changes._jdf.queryExecution().optimizedPlan().toString()


def _month_of_one_station(spark):
    """Thirty days of one station, a reading a day, in one partition."""
    return spark.range(0, 30, 1, 1).select(
        F.lit("S1").alias("station_code"), F.lit("N").alias("station_name"),
        (F.lit(datetime(2024, 4, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.col("id").cast("int"))).alias("dt"),
        F.lit("co").alias("pollutant"), F.col("id").cast("double").alias("value"), F.lit("ppm").alias("unit"),
        F.lit(None).cast("tinyint").alias("valid_flag"), F.lit("AGENCY").alias("source"), F.lit(T0).alias("created_at"))


def test_a_busy_station_is_merged_and_written_in_parts(spark, monkeypatch):
    """Files hold a limited number of rows, and one station's month is spread over the tasks of a merge."""
    from sensorflow.sources import store as module

    monkeypatch.setattr(module, "PIECE_ROWS", 10)
    store = TableStore.air(spark, f"{_work()}/air").create(_month_of_one_station(spark))
    assert len(_files_of(store)["month=2024-04-01"]) == 3
    tasks = store._piece(4, 4)
    assert _month_of_one_station(spark).select(tasks).distinct().count() == 4
    batch = _month_of_one_station(spark).select(F.dayofmonth("dt").alias("seq"), "station_code", "station_name", "dt", "pollutant",
                                                (F.col("value") + 100).alias("value"), "unit")
    report = ingest.load_air_batch(store, batch)
    assert (report.rows_updated, report.rows_inserted, report.rows_total) == (30, 0, 30)
    assert sorted(r["value"] for r in store.table().collect()) == [100.0 + i for i in range(30)]


def test_months_of_a_merge_do_not_share_tasks(spark):
    """Each of two years' months gets tasks of its own, so that none has to sort several months."""
    months = spark.range(24).select(F.lit("S1").alias("station_code"), F.add_months(F.lit("2023-01-01").cast("date"), F.col("id").cast("int"))
                                    .cast("timestamp_ntz").alias("dt"))
    store = TableStore.air(spark, f"{_work()}/air")
    assert months.select(store._piece(1, 24)).distinct().count() == 24


def test_upsert_reads_small_files_per_task(spark, monkeypatch):
    """Rows are far larger in memory than in files: tasks that shuffle them read little, and the setting is put back."""
    key = "spark.sql.files.maxPartitionBytes"
    store = TableStore.air(spark, f"{_work()}/air").create(_stored(spark))
    seen, write, before = [], TableStore._write, spark.conf.get(key)
    monkeypatch.setattr(TableStore, "_write", lambda self, rows: seen.append(spark.conf.get(key)) or write(self, rows))
    ingest.load_air_batch(store, _reading(spark, 1, 2.5))
    assert [int(size) for size in seen] == [16 * 1024 * 1024]
    assert spark.conf.get(key) == before
