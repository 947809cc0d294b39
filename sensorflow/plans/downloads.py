"""Download payloads and load them into the stored tables, with a report for every request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import fetch
from ..sources.store import TableStore
from .ingest import air_candidates_from_exports, air_candidates_from_latest, load_candidates, weather_candidates_from_payloads

REQUEST_KEY = ["feed", "request_id"]


def _by_request(payloads: DataFrame) -> DataFrame:
    """Payloads that count from the time of their request, not from that of the response."""
    return payloads.withColumn("fetched_at", F.col("requested_at"))


def load_landed(landing: fetch.Landing, air: TableStore, weather: TableStore) -> None:
    """Load all landed responses that no earlier run has loaded.

    For each stored key the latest request that brings it wins, by time, then
    feed, then id.  It doesn't matter in which run or order responses arrive,
    because the store keeps the order of the request with each row.  A run
    that breaks off is loaded again by the next one, which changes nothing.
    """
    new = landing.not_loaded()
    air_rows = air_candidates_from_exports(_by_request(fetch.export_payloads(new))).unionByName(
        air_candidates_from_latest(_by_request(fetch.latest_payloads(new))))
    weather_rows = weather_candidates_from_payloads(_by_request(fetch.weather_payloads(new)))
    work = run_dir(landing.spark, "load-landed")
    load_candidates(air, air_rows, "air_readings", landing.path, counts_to=f"{work}/air")
    load_candidates(weather, weather_rows, "weather_readings", landing.path, counts_to=f"{work}/weather")
    counts = landing.spark.read.parquet(f"{work}/air", f"{work}/weather").withColumnRenamed("id", "request_id")
    landing.mark_loaded(new.select("run", *REQUEST_KEY).join(counts, REQUEST_KEY, "left").select(
        "run", *REQUEST_KEY, F.coalesce("rows_submitted", F.lit(0)).cast("bigint").alias("rows_submitted")))


def request_report(landing: fetch.Landing, air: TableStore, weather: TableStore) -> DataFrame:
    """One row per request: status, error, size, rows brought, and the stored keys whose values come from it."""
    error = F.coalesce("error", F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status"))))
    last = F.max_by(F.struct("status", error.alias("error"), F.coalesce(F.length("body"), F.lit(0)).cast("bigint").alias("body_bytes")), "fetched_at")
    answers = landing.responses().groupBy(*REQUEST_KEY).agg(last.alias("last"))
    brought = landing.loaded().groupBy(*REQUEST_KEY).agg(F.sum("rows_submitted").alias("rows_submitted"))
    order = F.col("load_order")
    kept = air.read().select("load_order").unionByName(weather.read().select("load_order")).where(
        order["stream"] == landing.path).groupBy(order["feed"].alias("feed"), order["id"].alias("request_id")).agg(
        F.count("*").alias("rows_kept"))
    return answers.join(brought, REQUEST_KEY, "left").join(kept, REQUEST_KEY, "left").select(
        *REQUEST_KEY, "last.*", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_submitted", "rows_kept")))


def fetch_and_load(requests: DataFrame, landing: fetch.Landing, air: TableStore, weather: TableStore,
                   step: fetch.FetchStep | None = None, retry: bool = False) -> DataFrame:
    """Fetch what has no response yet, load what is not loaded yet, and report on every request made so far."""
    landing.fetch(requests, step, retry)
    load_landed(landing, air, weather)
    return request_report(landing, air, weather)
