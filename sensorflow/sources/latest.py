"""Nested latest-readings documents: locations, measurements and air rows.

A document is one JSON object per row.  It is validated once (HTTP status and a
JSON object body), parsed with an explicit schema, and flattened with
``posexplode`` so positions are kept for the last-write-wins order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import size_or_null, size_or_zero
from ..functions.numbers import json_number
from ..functions.times import parse_iso_offset
from .tables import spread

LATEST_SCHEMA = (
    "struct<results:array<struct<location:string,"
    "measurements:array<struct<parameter:string,value:string,unit:string,lastUpdated:string>>>>>"
)


def _error(status: Column, body: Column) -> Column:
    return F.when(status != 200, F.lit("http_status")).when(F.json_object_keys(body).isNull(), F.lit("not_json"))


def with_results(docs: DataFrame) -> DataFrame:
    """Add ``error`` and the parsed ``results`` array (NULL on error)."""
    df = spread(docs).withColumn("error", _error(F.col("status"), F.col("body")))
    return df.withColumn(
        "results", F.when(F.col("error").isNull(), F.from_json("body", LATEST_SCHEMA)["results"])
    ).drop("body")


def scan_latest_docs(docs: DataFrame) -> DataFrame:
    """One row per location entry of every readable document."""
    df = with_results(docs).select("doc_id", F.posexplode("results").alias("location_pos", "loc"))
    return df.select(
        "doc_id",
        F.col("location_pos").cast("int").alias("location_pos"),
        F.col("loc.location").alias("location"),
        size_or_null(F.col("loc.measurements")).cast("int").alias("n_measurements"),
    )


def flatten_measurements(docs: DataFrame) -> DataFrame:
    """One row per location and measurement, raw fields as text; empty lists give no rows."""
    df = with_results(docs).select(
        "doc_id", "station_code", "fetched_at", F.posexplode("results").alias("location_pos", "loc")
    )
    df = df.select(
        "doc_id", "station_code", "fetched_at", "location_pos",
        F.col("loc.location").alias("location"),
        F.posexplode("loc.measurements").alias("measurement_pos", "m"),
    )
    return df.select(
        "doc_id",
        F.col("location_pos").cast("int").alias("location_pos"),
        F.col("measurement_pos").cast("int").alias("measurement_pos"),
        "location",
        F.col("m.parameter").alias("parameter"),
        F.col("m.value").alias("value_text"),
        F.col("m.unit").alias("unit"),
        F.col("m.lastUpdated").alias("last_updated"),
        "station_code",
        "fetched_at",
    )


def parse_latest_docs(docs: DataFrame) -> DataFrame:
    """Air rows from documents: parsed time, lower-cased parameter, numeric value.

    Rows without a time or a parameter are dropped.  ``station_code`` is the
    document's configured station and ``station_name`` the location name.
    Also carries ``fetched_at`` for ordering.
    """
    flat = flatten_measurements(docs)
    df = flat.select(
        "doc_id", "location_pos", "measurement_pos", "station_code",
        F.col("location").alias("station_name"),
        parse_iso_offset(F.col("last_updated")).alias("dt"),
        F.lower("parameter").alias("pollutant"),
        json_number(F.col("value_text")).alias("value"),
        "unit",
        "fetched_at",
    )
    return df.where(F.col("dt").isNotNull() & F.col("pollutant").isNotNull())


def latest_load_order(rows: DataFrame) -> Column:
    """Arrival order: document time and id, then location, then measurement position."""
    return F.struct(
        rows["fetched_at"].alias("t"),
        F.lit("latest").alias("feed"),
        rows["doc_id"].cast("bigint").alias("id"),
        rows["location_pos"].cast("bigint").alias("p1"),
        rows["measurement_pos"].cast("bigint").alias("p2"),
        F.lit(None).cast("string").alias("stream"),
    )


def latest_load_counts(docs: DataFrame) -> DataFrame:
    """Per document: error state, locations, measurements, rows submitted and NULL values.

    Counted with array functions on each document, so no shuffle is needed.
    """
    df = with_results(docs)
    ms = F.flatten(F.transform(
        F.coalesce(F.col("results"), F.array()),
        lambda loc: F.coalesce(loc["measurements"], F.array()),
    ))
    kept = F.filter(ms, lambda m: parse_iso_offset(m["lastUpdated"]).isNotNull() & m["parameter"].isNotNull())
    ok = F.col("error").isNull()

    def count(c: Column) -> Column:
        return F.when(ok, c).otherwise(F.lit(0)).cast("bigint")

    return df.select(
        "doc_id",
        "status",
        "error",
        count(size_or_zero(F.col("results"))).alias("locations"),
        count(F.size(ms)).alias("measurements"),
        count(F.size(kept)).alias("rows_submitted"),
        count(F.size(F.filter(kept, lambda m: json_number(m["value"]).isNull()))).alias("null_values"),
    )
