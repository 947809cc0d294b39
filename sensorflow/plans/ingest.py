"""Load raw payloads into the stored tables with keyed upsert semantics.

Every load follows the same steps:

1. parse the payloads into candidate rows with an arrival order;
2. validate them against the table's rules (reason NULL means the row passes);
3. stage the validated rows once in the store's hidden folder, so the parse is
   not repeated by the quarantine write and the merge, and count them on the way;
4. append quarantined rows, with their reason, beside the table;
5. collapse repeated keys (latest arrival wins) and upsert, rewriting only the
   months the batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.text import normalize_label
from ..operators.conform import air_limit_reason, conform_weather
from ..operators.dedupe import latest_per_key, seq_order
from ..schemas import AIR_KEYS, AIR_REPLACED, WEATHER_KEYS, WEATHER_MEASURES, WEATHER_STATION_LIMIT
from ..sources.exports import export_load_order, parse_air_exports
from ..sources.latest import latest_load_order, parse_latest_docs
from ..sources.store import TableStore, UpsertReport
from ..sources.weather import parse_weather_payloads, weather_load_order


@dataclass
class LoadReport:
    """What one load did: rows submitted and quarantined, keys inserted and updated, final size."""

    table_name: str
    rows_submitted: int
    rows_inserted: int
    rows_updated: int
    rows_quarantined: int
    rows_total: int

    def as_row(self) -> tuple:
        return (self.table_name, self.rows_submitted, self.rows_inserted, self.rows_updated,
                self.rows_quarantined, self.rows_total)


REPORT_SCHEMA = (
    "table_name string, rows_submitted bigint, rows_inserted bigint, rows_updated bigint, "
    "rows_quarantined bigint, rows_total bigint"
)


def air_candidates_from_exports(exports: DataFrame) -> DataFrame:
    """Parsed export rows with their arrival order and the first broken rule (``reason``)."""
    rows = parse_air_exports(exports)
    return rows.select(
        *AIR_KEYS, *AIR_REPLACED,
        export_load_order(rows).alias("load_order"),
        air_limit_reason(F.col("station_code"), F.col("station_name"), F.col("pollutant"), F.col("unit")).alias("reason"),
    )


def air_candidates_from_latest(docs: DataFrame) -> DataFrame:
    """Parsed document rows (HTTP status 200, JSON objects) with arrival order and ``reason``."""
    rows = parse_latest_docs(docs)
    return rows.select(
        *AIR_KEYS, *AIR_REPLACED,
        latest_load_order(rows).alias("load_order"),
        air_limit_reason(F.col("station_code"), F.col("station_name"), F.col("pollutant"), F.col("unit")).alias("reason"),
    )


def air_candidates_from_batch(incoming: DataFrame) -> DataFrame:
    """Rows of an air upsert batch: keyless rows dropped, pollutant normalised, ``reason`` added."""
    rows = incoming.withColumn("pollutant", normalize_label(F.col("pollutant"))).where(
        F.col("dt").isNotNull() & F.col("pollutant").isNotNull()
    )
    return rows.select(
        *AIR_KEYS, *AIR_REPLACED,
        seq_order(F.col("seq")).alias("load_order"),
        air_limit_reason(F.col("station_code"), F.col("station_name"), F.col("pollutant"), F.col("unit")).alias("reason"),
    )


def _weather_reason(station_code: Column) -> Column:
    return F.when(station_code.isNull(), F.lit("station_code_null")).when(
        F.length(station_code) > WEATHER_STATION_LIMIT, F.lit("station_code_length")
    )


def weather_candidates_from_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed weather rows with arrival order and ``reason``."""
    rows = parse_weather_payloads(payloads)
    return rows.select(
        *WEATHER_KEYS, *WEATHER_MEASURES,
        weather_load_order(rows).alias("load_order"),
        _weather_reason(F.col("station_code")).alias("reason"),
    )


def weather_candidates_from_batch(incoming: DataFrame) -> DataFrame:
    """Rows of a weather upsert batch: timeless rows dropped, non-finite measures nulled, ``reason`` added."""
    rows = conform_weather(incoming).where(F.col("outcome") != "dropped")
    return rows.select(
        *WEATHER_KEYS, *WEATHER_MEASURES,
        seq_order(F.col("seq")).alias("load_order"),
        _weather_reason(F.col("station_code")).alias("reason"),
    )


def load_candidates(store: TableStore, candidates: DataFrame, table_name: str, stream: str | None = None,
                    load_id: str | None = None, counts_to: str | None = None) -> LoadReport:
    """Stage, quarantine, collapse and upsert candidate rows into ``store``.

    A load replaces what is stored.  Only between micro-batches of one
    ``stream`` does the later arrival win.  A load that runs again under the
    same ``load_id`` replaces its quarantined rows.  ``counts_to`` names a new
    folder for the rows that each payload brings (feed, id, rows_submitted).
    """
    if stream is not None:
        candidates = candidates.withColumn("load_order", F.col("load_order").withField("stream", F.lit(stream)))
    staging = store.staging_dir()
    seen = Observation()
    candidates = candidates.observe(
        seen, F.count_if(F.col("reason").isNull()).alias("ok"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
    rows = store.stage(candidates, f"{staging}/rows")
    counts = seen.get
    if counts["bad"]:
        store.write_quarantine(rows.where(F.col("reason").isNotNull()), load_id)
    ok = rows.where(F.col("reason").isNull())
    if counts_to is not None:
        ok.groupBy("load_order.feed", "load_order.id").agg(F.count("*").alias("rows_submitted")).write.parquet(counts_to)
    batch = latest_per_key(ok, store.keys, store.replaced, F.col("load_order")).drop("n_rows")
    report: UpsertReport = store.upsert(batch) if counts["ok"] else UpsertReport()
    store.remove_staging(staging)
    return LoadReport(table_name, counts["ok"], report.rows_inserted, report.rows_updated, counts["bad"], store.count())


def load_air_exports(store: TableStore, exports: DataFrame) -> LoadReport:
    """Load every raw export into the air store."""
    return load_candidates(store, air_candidates_from_exports(exports), "air_readings")


def load_air_latest(store: TableStore, docs: DataFrame) -> LoadReport:
    """Load latest-readings documents into the air store; documents without rows change nothing."""
    return load_candidates(store, air_candidates_from_latest(docs), "air_readings")


def load_weather(store: TableStore, payloads: DataFrame) -> LoadReport:
    """Load weather API payloads into the weather store."""
    return load_candidates(store, weather_candidates_from_payloads(payloads), "weather_readings")


def load_air_batch(store: TableStore, incoming: DataFrame) -> LoadReport:
    """Apply an air upsert batch (rows with ``seq``) to the air store."""
    return load_candidates(store, air_candidates_from_batch(incoming), "air_readings")


def load_weather_batch(store: TableStore, incoming: DataFrame) -> LoadReport:
    """Apply a weather upsert batch (rows with ``seq``) to the weather store."""
    return load_candidates(store, weather_candidates_from_batch(incoming), "weather_readings")


def refresh(air_store: TableStore, weather_store: TableStore, exports: DataFrame, docs: DataFrame,
            payloads: DataFrame) -> DataFrame:
    """One scheduled refresh: air (exports if any, else documents), then weather.

    An air failure raises before weather is touched, so weather is never
    loaded after a failed air load.  Returns one report row per table.
    """
    if exports.limit(1).count() > 0:
        air = load_air_exports(air_store, exports)
    else:
        air = load_air_latest(air_store, docs)
    weather = load_weather(weather_store, payloads)
    spark = air_store.spark
    return spark.createDataFrame([air.as_row(), weather.as_row()], REPORT_SCHEMA)


def run_refresh_every(air_store: TableStore, weather_store: TableStore, read_inputs, interval_minutes: float | None,
                      runs: int | None = None) -> list[DataFrame]:
    """Run ``refresh`` once, or every ``interval_minutes`` (``runs`` bounds the count).

    ``read_inputs()`` returns fresh (exports, docs, payloads) DataFrames for each run.
    """
    import time

    reports = []
    n = 0
    while True:
        exports, docs, payloads = read_inputs()
        reports.append(refresh(air_store, weather_store, exports, docs, payloads))
        n += 1
        if interval_minutes is None or (runs is not None and n >= runs):
            return reports
        time.sleep(interval_minutes * 60)
