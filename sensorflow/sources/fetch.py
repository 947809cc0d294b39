"""Download payloads on the executors, each request once, and keep the responses.

A request table holds one row per download: its feed ('export', 'latest' or
'weather'), an id, when it was asked for, the URL and what the load needs to
know about it, such as the station.  A ``Landing`` folder keeps every response
with its request.  It is the ledger of what was fetched, and gives the
responses back as payload tables for the parsers.

The fetch step turns request rows into response rows and can be replaced; the
default one sends HTTP GET requests.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REQUEST = (StructType().add("feed", "string").add("request_id", "long").add("requested_at", "timestamp_ntz").add("url", "string")
           .add("station_code", "string").add("station_name", "string").add("file_name", "string").add("city", "string")
           .add("start_date", "date").add("end_date", "date"))
# What a fetch step adds to a request: ``error`` tells why there is no status.
RESPONSE = (StructType(list(REQUEST)).add("status", "integer").add("body", "binary").add("error", "string")
            .add("fetched_at", "timestamp_ntz"))
LANDED = StructType(list(RESPONSE)).add("run", "string")
LOADED = "run string, feed string, request_id bigint, rows_submitted bigint"

Get = Callable[[str, float], tuple[int, bytes]]
FetchStep = Callable[[DataFrame], DataFrame]


def _http_get_factory() -> Get:
    """Build the default GET function here, so it travels to executors by value."""

    def http_get(url: str, timeout: float) -> tuple[int, bytes]:
        """GET ``url``; returns (status, body).  HTTP errors keep their status and body."""
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()

    return http_get


def requests(rows: DataFrame, feed: str, url: Column) -> DataFrame:
    """Request rows of one feed from rows with request_id and any other request columns.

    Without ``requested_at`` the requests count as made now (UTC).
    """
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None))
    given = {"feed": F.lit(feed), "url": url, "requested_at": now} | {c: F.col(c) for c in rows.columns if c != "url"}
    return rows.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in REQUEST))


def export_requests(files: DataFrame) -> DataFrame:
    """Requests for export files from (request_id, url, station_code, ...)."""
    return requests(files, "export", F.col("url"))


def weather_requests(ranges: DataFrame, base_url: str) -> DataFrame:
    """Requests '<base>/<start>/<end>/<station>' from (request_id, station_code, start_date, end_date)."""
    return requests(ranges, "weather", F.format_string(
        "%s/%s/%s/%s", F.lit(base_url.rstrip("/")), F.col("start_date").cast("string"), F.col("end_date").cast("string"),
        F.col("station_code")))


def latest_requests(cities: DataFrame, base_url: str) -> DataFrame:
    """Requests '<base>?city=<city>' from (request_id, city, station_code)."""
    return requests(cities, "latest", F.concat(F.lit(base_url), F.lit("?city="), F.url_encode(F.col("city"))))


def http_fetch(get: Get | None = None, timeout: float = 60.0, tasks: int | None = None) -> FetchStep:
    """A fetch step that calls ``get(url, timeout)`` for each request, on ``tasks`` tasks.

    A request that raises an error has no status and keeps the error's text;
    the others go on.  One response at a time is held in memory.
    """
    get = get or _http_get_factory()

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.binary(), pa.string(), pa.timestamp("us")]
        for batch in batches:
            for i, url in enumerate(batch.column("url").to_pylist()):
                status = body = error = None
                try:
                    status, body = get(url, timeout)
                except Exception as exc:  # a failed request is recorded, not raised
                    error = f"{type(exc).__name__}: {exc}"
                answer = [status, body, error, datetime.now(timezone.utc).replace(tzinfo=None)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, *(pa.array([x], kind) for x, kind in zip(answer, kinds))], names=RESPONSE.names)

    def fetch(rows: DataFrame) -> DataFrame:
        return (rows.repartition(tasks) if tasks else rows).mapInArrow(answered, RESPONSE)

    return fetch


class Landing:
    """All responses ever fetched, in one folder.

        <path>/responses/run=<id>/   requests with their responses, one run for each call of ``fetch``
        <path>/loaded/run=<id>/      which runs were loaded, with the rows that each request brought
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create(self) -> Landing:
        """Start an empty landing folder; fails if there is one."""
        self.spark.createDataFrame([], RESPONSE).write.parquet(f"{self.path}/responses/run=none")
        self.spark.createDataFrame([], LOADED).drop("run").write.parquet(f"{self.path}/loaded/run=none")
        return self

    def responses(self) -> DataFrame:
        """Every request with its response and the ``run`` that fetched it."""
        return self.spark.read.schema(LANDED).parquet(f"{self.path}/responses")

    def loaded(self) -> DataFrame:
        """(run, feed, request_id, rows_submitted) of every request that was loaded."""
        return self.spark.read.schema(LOADED).parquet(f"{self.path}/loaded")

    def fetch(self, wanted: DataFrame, step: FetchStep | None = None, retry: bool = False) -> str:
        """Fetch the requests that have no response yet; with ``retry`` also those whose response was an error.

        The responses are written as they come, so nothing fetches them again.
        Returns the name of the run.
        """
        known = self.responses().where("status = 200" if retry else "true").select("feed", "request_id")
        run = f"r{uuid.uuid4().hex}"
        new = wanted.select(*REQUEST.names).dropDuplicates(["feed", "request_id"]).join(known, ["feed", "request_id"], "left_anti")
        (step or http_fetch())(new.select(*REQUEST.names)).select(*RESPONSE.names).write.parquet(f"{self.path}/responses/run={run}")
        return run

    def not_loaded(self) -> DataFrame:
        """Responses of the runs that no load has finished yet."""
        return self.responses().join(self.loaded().select("run").distinct(), "run", "left_anti")

    def mark_loaded(self, counts: DataFrame) -> None:
        """Record (run, feed, request_id, rows_submitted) of loaded requests."""
        counts.write.partitionBy("run").mode("append").parquet(f"{self.path}/loaded")


def _text(body: Column) -> Column:
    return F.make_valid_utf8(body.cast("string"))


def export_payloads(responses: DataFrame) -> DataFrame:
    """Successful export responses as an ``air_exports`` table, with the time of the request."""
    return responses.where("feed = 'export' and status = 200").select(
        F.col("request_id").alias("export_id"), "station_code", "station_name", "file_name", "fetched_at", "body", "requested_at")


def latest_payloads(responses: DataFrame) -> DataFrame:
    """Responses with latest readings as a ``latest_docs`` table, with the time of the request."""
    return responses.where("feed = 'latest'").select(
        F.col("request_id").alias("doc_id"), "station_code", "city", "fetched_at", "status", _text(F.col("body")).alias("body"),
        "requested_at")


def weather_payloads(responses: DataFrame) -> DataFrame:
    """Weather responses as a ``weather_payloads`` table, with the time of the request."""
    return responses.where("feed = 'weather'").select(
        F.col("request_id").alias("payload_id"), "station_code", "start_date", "end_date", "fetched_at", "status",
        _text(F.col("body")).alias("body"), "requested_at")
