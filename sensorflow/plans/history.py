"""What each payload does to the stored tables when payloads are loaded one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import AIR_KEYS, WEATHER_KEYS
from .ingest import air_candidates_from_exports, air_candidates_from_latest, weather_candidates_from_payloads

PAYLOAD = ["source", "id", "fetched_at"]
COUNTS = ["rows_submitted", "rows_quarantined", "rows_inserted", "rows_updated"]


def _series(stored: DataFrame, keys: list[str], parts: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """Counts of the payloads that feed one table; a part is (source, id column, payloads, parsed rows)."""
    payloads = reduce(DataFrame.unionByName, (
        p.select(F.lit(source).alias("source"), F.col(id_column).cast("bigint").alias("id"), "fetched_at")
        for source, id_column, p, _ in parts))
    rows = reduce(DataFrame.unionByName, (
        r.select(F.lit(source).alias("source"), F.col("load_order.id").alias("id"), F.col("load_order.t").alias("fetched_at"),
                 *keys, F.col("reason").isNull().alias("ok"))
        for source, _, _, r in parts))
    # one row per payload and key; held-back rows share a key of their own
    once = rows.groupBy(*PAYLOAD, *(F.when(F.col("ok"), F.col(k)).alias(k) for k in keys), "ok").agg(F.count("*").alias("n"))
    order = F.struct("fetched_at", "source", "id")
    submitted = once.where("ok").withColumn("first", F.min(order).over(Window.partitionBy(*keys)) == order)
    known = stored.select(*keys, F.lit(True).alias("known"))
    new = F.col("first") & F.col("known").isNull()
    loaded = submitted.join(known, keys, "left").groupBy(*PAYLOAD).agg(
        F.sum("n").alias("rows_submitted"), F.count_if(new).alias("rows_inserted"), F.count_if(~new).alias("rows_updated"))
    held = once.where("not ok").groupBy(*PAYLOAD).agg(F.sum("n").alias("rows_quarantined"))
    return payloads.join(loaded, PAYLOAD, "left").join(held, PAYLOAD, "left").select(
        *PAYLOAD, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS))


def load_history(air: DataFrame, weather: DataFrame, exports: DataFrame, docs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per payload: rows submitted and quarantined, keys inserted and updated.

    Payloads count as loads of their own in the order in which they were
    fetched, exports and documents into the air table, weather payloads into
    the weather table.  Nothing is written: a key is new in the first payload
    that brings it, unless it was stored before.
    """
    return _series(air, AIR_KEYS, [
        ("export", "export_id", exports, air_candidates_from_exports(exports)),
        ("latest", "doc_id", docs, air_candidates_from_latest(docs)),
    ]).unionByName(_series(weather, WEATHER_KEYS, [
        ("weather", "payload_id", payloads, weather_candidates_from_payloads(payloads)),
    ]))
