"""Every job of the library bound to a folder of tables: ``fn(spark, folder) -> DataFrame``.

``folder`` holds one Parquet file per table (``air_readings.parquet`` and so
on).  Jobs that write (loads, streams, reports) work in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``): they first copy the
stored table into a month-partitioned store, then load into it, and return the
table after the load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import (approx, asof, conform, dedupe, episodes, forecast, labels, merge, quality, rose,
                         shifts, timeseries, trend, units, validity)
from ..session import run_dir, setting
from ..sources import exports as ex
from ..sources import latest as lt
from ..sources.reports import write_csv_report, write_text_line
from ..sources.store import READ_BYTES, TableStore
from ..sources.summaries import DailySketches
from ..sources.tables import read_table, register_views
from ..streaming import ingest_stream as st
from ..streaming.alerts import LimitAlerts
from . import history, ingest, report

DEFAULT_POLLUTANT = "pm2_5"
DEFAULT_AIR_STATION = "39990001"
DEFAULT_MET_STATION = "M00000"


def _air(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "air_readings")


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_readings")


def _reported(df: DataFrame, out: str | None, label: str) -> DataFrame:
    """Write a small result as a CSV report into ``out`` (by default a new run folder) and return it, computed once."""
    df = df.persist()
    write_csv_report(df, out or run_dir(df.sparkSession, label))
    return df


# Stored-table analytics --------------------------------------------------

def table_counts(spark, folder, out=None):
    return _reported(agg.table_counts(_air(spark, folder), _weather(spark, folder)), out, "table-counts")


def union_table_counts(spark, folder):
    return agg.union_table_counts(_air(spark, folder), _weather(spark, folder))


def date_ranges(spark, folder):
    return agg.date_ranges(_air(spark, folder), _weather(spark, folder))


def date_ranges_transposed(spark, folder, out=None):
    return _reported(agg.date_ranges_transposed(_air(spark, folder), _weather(spark, folder)), out, "date-ranges")


def pollutant_overview(spark, folder, out=None):
    return _reported(agg.pollutant_overview(_air(spark, folder)), out, "pollutant-overview")


def top_pollutants(spark, folder):
    return agg.top_pollutants(_air(spark, folder))


def hourly_mean(spark, folder, pollutant=DEFAULT_POLLUTANT, out=None):
    return _reported(agg.hourly_mean(_air(spark, folder), pollutant), out, "hourly-mean")


def hourly_mean_by_station(spark, folder, pollutant=DEFAULT_POLLUTANT):
    return agg.hourly_mean_by_station(_air(spark, folder), pollutant)


def daily_pollutant_stats(spark, folder):
    return agg.daily_pollutant_stats(_air(spark, folder))


def monthly_coverage(spark, folder):
    return agg.monthly_coverage(_air(spark, folder))


def coverage_rollup(spark, folder):
    return agg.coverage_rollup(_air(spark, folder))


def pollution_rose(spark, folder):
    return rose.pollution_rose(_air(spark, folder), _weather(spark, folder))


def missing_weather_hours(spark, folder):
    return quality.missing_weather_hours(_weather(spark, folder))


def next_weather_requests(spark, folder, first=date(2024, 1, 1), last=date(2024, 12, 31)):
    return quality.next_weather_requests(_weather(spark, folder), read_table(spark, folder, "weather_payloads"), first, last)


def unit_conflicts(spark, folder):
    return quality.unit_conflicts(_air(spark, folder))


def pollutant_label_variants(spark, folder):
    return quality.pollutant_label_variants(_air(spark, folder))


def station_name_variants(spark, folder):
    return quality.station_name_variants(_air(spark, folder))


def rolling_24h_mean(spark, folder):
    return timeseries.rolling_24h_mean(_air(spark, folder))


def weather_gap_fill(spark, folder):
    return timeseries.weather_gap_fill(_weather(spark, folder))


def pollutant_trend(spark, folder):
    return trend.pollutant_trend(_air(spark, folder))


def latest_weather_before(spark, folder, max_age_hours=3):
    return asof.latest_weather_before(read_table(spark, folder, "air_network"), read_table(spark, folder, "network_sites"),
                                      read_table(spark, folder, "weather_network"), max_age_hours)


def overlapping_episodes(spark, folder, pollutant=DEFAULT_POLLUTANT, limit=50.0):
    return episodes.overlapping_episodes(read_table(spark, folder, "air_network"), read_table(spark, folder, "network_sites"), pollutant, limit)


def sensor_shifts(spark, folder, price=10.0):
    return shifts.sensor_shifts(read_table(spark, folder, "air_network"), price)


def pollutant_forecast(spark, folder, pollutant=DEFAULT_POLLUTANT, out=None):
    """Forecasts for the last tenth of the time span by a model of the rest, with what was measured.

    The model stays in ``<out>/model`` for later forecasts; ``<out>/error``
    sets its error beside that of the stations' mean levels.
    """
    work = out or run_dir(spark, "forecast")
    forecast.hourly_series(_air(spark, folder), pollutant).write.parquet(f"{work}/series")
    series, weather = spark.read.parquet(f"{work}/series"), _weather(spark, folder)
    known = forecast.split_time(series)
    if series.isEmpty():
        return series.withColumn("predicted", F.lit(None).cast("double"))
    model = forecast.Forecaster(f"{work}/model").train(series.where(known), weather)
    model.forecast(series, weather).where(~known).write.parquet(f"{work}/forecasts")
    forecasts = spark.read.parquet(f"{work}/forecasts")
    write_csv_report(forecast.forecast_error(forecasts), f"{work}/error")
    return forecasts.drop("level")


def approx_station_counts(spark, folder):
    return approx.approx_station_counts(_air(spark, folder))


def pollutant_value_quantiles(spark, folder):
    return approx.pollutant_value_quantiles(_air(spark, folder))


def hourly_mean_approx(spark, folder, pollutant=DEFAULT_POLLUTANT):
    return approx.hourly_mean_approx(_air(spark, folder), pollutant)


def query_tables(spark, folder, sql=None, args=None):
    """Run SQL with named parameters over the stored tables, registered as views under their names."""
    register_views(spark, folder)
    default = (
        "SELECT make_timestamp_ntz(year(dt), month(dt), day(dt), hour(dt), 0, 0) AS hr, avg(value) AS avg_value "
        "FROM air_readings WHERE pollutant = :p GROUP BY 1 ORDER BY 1"
    )
    return spark.sql(sql or default, args=args if args is not None else {"p": DEFAULT_POLLUTANT})


# Raw payload readers ------------------------------------------------------

def scan_air_export_cells(spark, folder):
    return ex.scan_air_export_cells(read_table(spark, folder, "air_exports"))


def normalize_headers(spark, folder):
    return ex.normalize_headers(read_table(spark, folder, "air_exports"))


def header_layouts(spark, folder):
    return ex.header_layouts(read_table(spark, folder, "air_exports"))


def parse_air_exports(spark, folder):
    return ex.parse_air_exports(read_table(spark, folder, "air_exports")).drop("fetched_at")


def unparsed_export_lines(spark, folder):
    return ex.unparsed_export_lines(read_table(spark, folder, "air_exports"))


def export_load_counts(spark, folder):
    return ex.export_load_counts(read_table(spark, folder, "air_exports"))


def export_body_duplicates(spark, folder):
    return ex.export_body_duplicates(read_table(spark, folder, "air_exports"))


def scan_latest_docs(spark, folder):
    return lt.scan_latest_docs(read_table(spark, folder, "latest_docs"))


def flatten_measurements(spark, folder):
    return lt.flatten_measurements(read_table(spark, folder, "latest_docs")).drop("station_code", "fetched_at")


def parse_latest_docs(spark, folder):
    return lt.parse_latest_docs(read_table(spark, folder, "latest_docs")).drop("fetched_at")


def latest_load_counts(spark, folder):
    return lt.latest_load_counts(read_table(spark, folder, "latest_docs"))


def quarantined_export_rows(spark, folder):
    return conform.quarantined_payload_rows(
        ex.parse_air_exports(read_table(spark, folder, "air_exports")),
        lt.parse_latest_docs(read_table(spark, folder, "latest_docs")),
    )


# Upsert batches (lazy) ------------------------------------------------------

def _held_back(conformed: DataFrame, out: str) -> None:
    """Report the rows per outcome, then write the quarantined rows with their reason."""
    write_csv_report(conform.outcome_counts(conformed), f"{out}/outcomes")
    conformed.where("outcome = 'quarantined'").write.parquet(f"{out}/quarantine")


def conform_air_rows(spark, folder, out=None):
    incoming = read_table(spark, folder, "air_incoming")
    _held_back(conform.conform_air(incoming), out or run_dir(spark, "conform-air"))
    return conform.conform_air_rows(incoming)


def conform_weather_rows(spark, folder, out=None):
    incoming = read_table(spark, folder, "weather_incoming")
    _held_back(conform.conform_weather(incoming), out or run_dir(spark, "conform-weather"))
    return conform.conform_weather_rows(incoming)


def dedupe_air_batch(spark, folder):
    return dedupe.dedupe_air_batch(read_table(spark, folder, "air_incoming"))


def dedupe_weather_batch(spark, folder):
    return dedupe.dedupe_weather_batch(read_table(spark, folder, "weather_incoming"))


def repeated_batch_keys(spark, folder):
    return dedupe.repeated_batch_keys(read_table(spark, folder, "air_incoming"))


def upsert_air_summary(spark, folder):
    return merge.upsert_air_summary(_air(spark, folder), read_table(spark, folder, "air_incoming"))


def upsert_weather_summary(spark, folder):
    return merge.upsert_weather_summary(_weather(spark, folder), read_table(spark, folder, "weather_incoming"))


def touched_months(spark, folder):
    return merge.touched_months(_air(spark, folder), read_table(spark, folder, "air_incoming"))


# Loads into a store ---------------------------------------------------------

def _air_store(spark, folder, work) -> TableStore:
    return TableStore.air(spark, f"{work}/air_readings").create(_air(spark, folder))


def _weather_store(spark, folder, work) -> TableStore:
    return TableStore.weather(spark, f"{work}/weather_readings").create(_weather(spark, folder))


def _loaded(store: TableStore, load, rows: DataFrame, work: str) -> DataFrame:
    """Load ``rows`` into the store, write the load's report beside it and return the table."""
    report_row = load(store, rows).as_row()
    write_csv_report(store.spark.createDataFrame([report_row], ingest.REPORT_SCHEMA), f"{work}/load_report")
    return store.table()


def upsert_air(spark, folder, out=None):
    """Validate, quarantine and merge the air batch into a store; return the table after the merge."""
    work = out or run_dir(spark, "upsert-air")
    return _loaded(_air_store(spark, folder, work), ingest.load_air_batch, read_table(spark, folder, "air_incoming"), work)


def reading_changes(spark, folder):
    """What loading the air batch inserts and really changes, by comparing the store's versions."""
    work = run_dir(spark, "reading-changes")
    store = _air_store(spark, folder, work)
    before = store.version()
    ingest.load_air_batch(store, read_table(spark, folder, "air_incoming"))
    return store.changes(before, store.version())


def period_quantiles(spark, folder, first=date(2024, 1, 1), last=date(2024, 12, 31)):
    """Median and 98th percentile of a period per station and pollutant, from daily sketches of the air table."""
    work = run_dir(spark, "period-quantiles")
    sketches = DailySketches(spark, f"{work}/daily")
    sketches.refresh(_air_store(spark, folder, work))
    return sketches.quantiles(first, last, {"median": 0.5, "p98": 0.98})


def upsert_weather(spark, folder, out=None):
    work = out or run_dir(spark, "upsert-weather")
    return _loaded(_weather_store(spark, folder, work), ingest.load_weather_batch, read_table(spark, folder, "weather_incoming"), work)


def ingest_air_exports(spark, folder, out=None):
    work = out or run_dir(spark, "ingest-air-exports")
    return _loaded(_air_store(spark, folder, work), ingest.load_air_exports, read_table(spark, folder, "air_exports"), work)


def ingest_air_latest(spark, folder, out=None):
    work = out or run_dir(spark, "ingest-air-latest")
    return _loaded(_air_store(spark, folder, work), ingest.load_air_latest, read_table(spark, folder, "latest_docs"), work)


def ingest_weather(spark, folder, out=None):
    work = out or run_dir(spark, "ingest-weather")
    return _loaded(_weather_store(spark, folder, work), ingest.load_weather, read_table(spark, folder, "weather_payloads"), work)


def refresh_tables(spark, folder):
    work = run_dir(spark, "refresh")
    return ingest.refresh(
        _air_store(spark, folder, work), _weather_store(spark, folder, work),
        read_table(spark, folder, "air_exports"), read_table(spark, folder, "latest_docs"),
        read_table(spark, folder, "weather_payloads"),
    )


def load_history(spark, folder):
    """What each raw payload does to the stored tables when loaded in turn."""
    return history.load_history(_air(spark, folder), _weather(spark, folder), *(
        read_table(spark, folder, name) for name in ("air_exports", "latest_docs", "weather_payloads")))


# Rewrites of the air table -----------------------------------------------------

def flag_air_readings(spark, folder):
    """Fill empty validity flags in a copy of the air table, with a report per pollutant and reason."""
    work = run_dir(spark, "flag-air")
    validity.flag_air_readings(_air(spark, folder)).write.parquet(f"{work}/flagged")
    flagged = spark.read.parquet(f"{work}/flagged")
    TableStore.air(spark, f"{work}/air_readings").create(flagged)
    write_csv_report(validity.flag_report(flagged), f"{work}/report")
    return flagged.select("station_code", "dt", "pollutant", "value", "valid_flag", "reason")


def merge_label_variants(spark, folder):
    """Give spellings of one pollutant a common label in a copy of the air table, with a report per old label."""
    work, air = run_dir(spark, "merge-labels"), _air(spark, folder)
    # a few rows, which the merge and its report look up: the readings are counted for them once
    labels.common_labels(air).write.parquet(f"{work}/labels")
    names = spark.read.parquet(f"{work}/labels")
    with setting(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES):
        labels.merge_label_variants(air, names).write.parquet(f"{work}/merged")
    merged = spark.read.parquet(f"{work}/merged")
    TableStore.air(spark, f"{work}/air_readings").create(merged)
    write_csv_report(labels.relabel_report(names, merged), f"{work}/report")
    return merged


def harmonize_units(spark, folder):
    """Bring all concentrations to µg/m3 in a copy of the air table, with a report per pollutant and old unit."""
    work = run_dir(spark, "harmonize-units")
    units.harmonize_units(_air(spark, folder)).write.parquet(f"{work}/harmonized")
    harmonized = spark.read.parquet(f"{work}/harmonized")
    TableStore.air(spark, f"{work}/air_readings").create(harmonized)
    write_csv_report(units.unit_report(harmonized), f"{work}/report")
    return harmonized.select("station_code", "dt", "pollutant", "value", "unit", "old_unit")


# Reports ---------------------------------------------------------------------

def profile_report(spark, folder, pollutant=DEFAULT_POLLUTANT):
    out = run_dir(spark, "profile-report")
    done = report.profile_report(_air(spark, folder), _weather(spark, folder), out, pollutant)
    return report.listing(spark, done)


def write_report_files(spark, folder):
    out = run_dir(spark, "report-files")
    return report.listing(spark, report.write_report_files(_air(spark, folder), _weather(spark, folder), out))


# Streams ---------------------------------------------------------------------

def _stream_source(spark, folder, name):
    return st.read_table_stream(spark, folder, name)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_air_exports(spark, folder):
    work = run_dir(spark, "stream-exports")
    store = _air_store(spark, folder, work)
    _finish(st.stream_air_exports(_stream_source(spark, folder, "air_exports"), store, f"{work}/checkpoint"))
    return store.table()


def stream_latest_docs(spark, folder):
    work = run_dir(spark, "stream-latest")
    store = _air_store(spark, folder, work)
    _finish(st.stream_latest_docs(_stream_source(spark, folder, "latest_docs"), store, f"{work}/checkpoint"))
    return store.table()


def stream_weather_payloads(spark, folder):
    work = run_dir(spark, "stream-weather")
    store = _weather_store(spark, folder, work)
    _finish(st.stream_weather_payloads(_stream_source(spark, folder, "weather_payloads"), store, f"{work}/checkpoint"))
    return store.table()


def stream_air_incoming(spark, folder):
    work = run_dir(spark, "stream-air-incoming")
    store = _air_store(spark, folder, work)
    _finish(st.stream_air_incoming(_stream_source(spark, folder, "air_incoming"), store, f"{work}/checkpoint"))
    return store.table()


def stream_weather_incoming(spark, folder):
    work = run_dir(spark, "stream-weather-incoming")
    store = _weather_store(spark, folder, work)
    _finish(st.stream_weather_incoming(_stream_source(spark, folder, "weather_incoming"), store, f"{work}/checkpoint"))
    return store.table()


def stream_hourly_mean(spark, folder, pollutant=DEFAULT_POLLUTANT):
    work = run_dir(spark, "stream-hourly")
    store = _air_store(spark, folder, work)
    series = st.HourlySeries(spark, f"{work}/hourly_mean", pollutant)
    series.refresh(store)
    q = st.stream_air_incoming(_stream_source(spark, folder, "air_incoming"), store, f"{work}/checkpoint",
                               after_batch=series.after_batch(store))
    _finish(q)
    return series.read()


def limit_alerts(spark, folder, pollutant=DEFAULT_POLLUTANT, limit=25.0):
    """Periods in which a station's 24-hour mean is above the limit, kept while air_network arrives as a stream."""
    watched = LimitAlerts(spark, run_dir(spark, "limit-alerts"), pollutant, limit)
    _finish(watched.watch(_stream_source(spark, folder, "air_network")))
    return watched.alerts()
