"""Keyed upsert of a collapsed batch into a stored table, as a lazy DataFrame.

An incoming row replaces the stored row's replaceable columns (an incoming
NULL overwrites), unless both came with the same stream and the stored one
arrived later; the kept columns (flags, source, creation time) survive every
update.  Keeping the arrival order with each row is what lets micro-batches
arrive out of order and be replayed without changing the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import month_of
from ..schemas import (
    AIR_COLUMNS, AIR_KEPT, AIR_KEYS, AIR_REPLACED, AIR_SOURCE,
    WEATHER_COLUMNS, WEATHER_KEPT, WEATHER_KEYS, WEATHER_MEASURES,
)
from .dedupe import DEDUPE_AIR_BATCH_SQL, DEDUPE_WEATHER_BATCH_SQL, dedupe_air, dedupe_weather

# ``stream`` names the stream that a row came with; it is NULL for rows of a batch load.
ORDER_TYPE = "struct<t:timestamp_ntz,feed:string,id:bigint,p1:bigint,p2:bigint,stream:string>"


def air_defaults(load_time: Column) -> dict[str, Column]:
    """Kept-column values of a newly inserted air key."""
    return {
        "valid_flag": F.lit(None).cast("tinyint"),
        "source": F.lit(AIR_SOURCE),
        "created_at": load_time,
    }


def weather_defaults(load_time: Column) -> dict[str, Column]:
    """Kept-column values of a newly inserted weather key."""
    return {"created_at": load_time}


def with_order(stored: DataFrame) -> DataFrame:
    """Give a stored table the arrival-order column if it has none (rows loaded before tracking)."""
    if "load_order" in stored.columns:
        return stored
    return stored.withColumn("load_order", F.lit(None).cast(ORDER_TYPE))


def merge_keyed(stored: DataFrame, batch: DataFrame, keys: list[str], replaced: list[str],
                defaults: dict[str, Column], parts: list[str] | None = None, pieces: int | None = None) -> DataFrame:
    """Merge ``batch`` (one row per key, with ``load_order``) into ``stored``.

    Returns every key of either side with the table's columns, ``load_order``
    and ``_action``: 'inserted', 'updated', 'stale' (an older arrival that lost
    to the stored row) or 'unchanged'.

    Both sides are put together and each key's rows meet in a window, so stored
    rows are shuffled once.  ``parts`` names columns of both sides that follow
    from the key (a table's partition columns).  They are returned too.  With
    ``pieces`` the last of them is the number of the task, out of so many, that
    merges the row; its rows come grouped by ``parts``, ready to be written.
    """
    parts = parts or []
    kept = list(defaults)
    s = with_order(stored).select(*keys, *parts, F.struct(*replaced, *kept, "load_order").alias("_s"))
    n = batch.select(*keys, *parts, F.struct(*replaced, "load_order").alias("_n"))
    both = s.unionByName(n, allowMissingColumns=True)
    if pieces is not None:
        both = both.repartitionById(pieces, F.col(parts[-1]))
    key = Window.partitionBy(*parts, *keys)
    j = both.withColumns({"_new": F.first("_n", ignorenulls=True).over(key), "_stored": F.count("_s").over(key)}).where(
        F.col("_s").isNotNull() | (F.col("_stored") == 0)).withColumn("_n", F.col("_new"))
    old, new = F.col("_s"), F.col("_n")
    # orders of different loads can't be compared: only a micro-batch of the same stream can be late
    late = (new["load_order"]["stream"] == old["load_order"]["stream"]) & (new["load_order"] < old["load_order"])
    take_new = new.isNotNull() & ~F.coalesce(late, F.lit(False))
    action = (
        F.when(old.isNull(), F.lit("inserted"))
        .when(new.isNull(), F.lit("unchanged"))
        .when(take_new, F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    cols = [F.col(k) for k in (*keys, *parts)]
    cols += [F.when(take_new, new[c]).otherwise(old[c]).alias(c) for c in replaced]
    cols += [F.when(old.isNotNull(), old[c]).otherwise(defaults[c]).alias(c) for c in kept]
    cols += [F.when(take_new, new["load_order"]).otherwise(old["load_order"]).alias("load_order"), action.alias("_action")]
    return j.select(*cols)


def merge_air(stored: DataFrame, batch: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Air merge: station_name, value and unit replaced; valid_flag, source, created_at kept."""
    return merge_keyed(stored, batch, AIR_KEYS, AIR_REPLACED, air_defaults(load_time or F.current_timestamp()))


def merge_weather(stored: DataFrame, batch: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Weather merge: the six measures replaced; created_at kept."""
    return merge_keyed(stored, batch, WEATHER_KEYS, WEATHER_MEASURES,
                       weather_defaults(load_time or F.current_timestamp()))


def upsert_air(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The air table after merging the validated, collapsed batch (lazy; nothing is written)."""
    return merge_air(stored, dedupe_air(incoming)).select(*AIR_COLUMNS)


def upsert_weather(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The weather table after merging the validated, collapsed batch (lazy; nothing is written)."""
    return merge_weather(stored, dedupe_weather(incoming)).select(*WEATHER_COLUMNS)


def _key_match(stored: DataFrame, batch: DataFrame, keys: list[str], compared: list[str]) -> DataFrame:
    """Batch keys with whether each is stored and whether its compared values differ (NULL equals NULL)."""
    n = batch.select(*keys, F.struct(*compared).alias("_new"))
    # Stored rows are first cut to the batch's keys with a semi join, whose build
    # side is the batch: Spark broadcasts a batch under its size limit and the
    # stored table streams through unshuffled.  Only the hits meet the batch.
    hits = stored.join(n.select(*keys), keys, "left_semi")
    s = hits.select(*keys, F.struct(*compared).alias("_old"), F.lit(True).alias("_stored"))
    j = n.join(s, keys, "left")
    return j.select(
        *keys,
        F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"),
        (F.col("_stored").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"),
    )


def upsert_air_summary(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row describing what the air batch upsert does, computed without writing."""
    from .conform import conform_air

    outcomes = conform_air(incoming).agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("outcome") == "dropped").alias("rows_dropped"),
        F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined"),
        F.count_if(F.col("outcome") == "ok").alias("rows_submitted"),
    )
    keys = _key_match(stored, dedupe_air(incoming), AIR_KEYS, AIR_REPLACED).agg(
        F.count("*").alias("keys_submitted"),
        F.count_if(~F.col("stored")).alias("rows_inserted"),
        F.count_if(F.col("stored")).alias("rows_updated"),
        F.count_if(F.col("changed")).alias("rows_changed"),
    )
    total = stored.agg(F.count("*").alias("rows_stored"))
    return _one_row(outcomes, keys, total).select(
        "rows_read", "rows_dropped", "rows_quarantined", "rows_submitted", "keys_submitted",
        "rows_inserted", "rows_updated", "rows_changed",
        (F.col("rows_stored") + F.col("rows_inserted")).alias("rows_total"),
    )


def upsert_weather_summary(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row describing what the weather batch upsert does, computed without writing."""
    from .conform import conform_weather

    outcomes = conform_weather(incoming).agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("outcome") == "dropped").alias("rows_dropped"),
        F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined"),
        F.count_if(F.col("outcome") == "ok").alias("rows_submitted"),
        F.sum(F.when(F.col("outcome") == "ok", F.col("nonfinite")).otherwise(0)).cast("bigint").alias("values_nulled"),
    )
    keys = _key_match(stored, dedupe_weather(incoming), WEATHER_KEYS, WEATHER_MEASURES).agg(
        F.count("*").alias("keys_submitted"),
        F.count_if(~F.col("stored")).alias("rows_inserted"),
        F.count_if(F.col("stored")).alias("rows_updated"),
    )
    total = stored.agg(F.count("*").alias("rows_stored"))
    return _one_row(outcomes, keys, total).select(
        "rows_read", "rows_dropped", "rows_quarantined", "rows_submitted", "keys_submitted",
        "rows_inserted", "rows_updated", F.coalesce("values_nulled", F.lit(0)).cast("bigint").alias("values_nulled"),
        (F.col("rows_stored") + F.col("rows_inserted")).alias("rows_total"),
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (joined on a constant, each side has one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def touched_months(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Calendar months the air batch writes to, with new and existing keys and rows stored before."""
    keys = _key_match(stored, dedupe_air(incoming), AIR_KEYS, AIR_REPLACED).withColumn("month", month_of(F.col("dt")))
    per_month = keys.groupBy("month").agg(
        F.count_if(~F.col("stored")).alias("keys_new"), F.count_if(F.col("stored")).alias("keys_existing")
    )
    stored_rows = stored.groupBy(month_of(F.col("dt")).alias("month")).agg(F.count("*").alias("rows_stored"))
    return per_month.join(stored_rows, "month", "left").select(
        "month", "keys_new", "keys_existing", F.coalesce("rows_stored", F.lit(0)).alias("rows_stored")
    )


# Reference SQL (DuckDB dialect), used by the tests.

UPSERT_AIR_SUMMARY_SQL = f"""
WITH c AS (
  SELECT lower(regexp_replace(pollutant, '^\\s+|\\s+$', '', 'g')) AS p, * FROM air_incoming),
o AS (
  SELECT count(*) AS rows_read,
         count(*) FILTER (WHERE dt IS NULL OR p IS NULL) AS rows_dropped,
         count(*) FILTER (WHERE dt IS NOT NULL AND p IS NOT NULL AND (station_code IS NULL OR length(station_code) > 20
             OR length(station_name) > 100 OR length(p) > 16 OR length(unit) > 16)) AS rows_quarantined
  FROM c),
d AS ({DEDUPE_AIR_BATCH_SQL}),
k AS (
  SELECT count(*) AS keys_submitted, sum(n_rows) AS rows_submitted,
         count(*) FILTER (WHERE s.station_code IS NULL) AS rows_inserted,
         count(*) FILTER (WHERE s.station_code IS NOT NULL) AS rows_updated,
         count(*) FILTER (WHERE s.station_code IS NOT NULL AND (d.station_name IS DISTINCT FROM s.station_name
             OR d.value IS DISTINCT FROM s.value OR d.unit IS DISTINCT FROM s.unit)) AS rows_changed
  FROM d LEFT JOIN air_readings s USING (station_code, dt, pollutant))
SELECT rows_read, rows_dropped, rows_quarantined, rows_submitted, keys_submitted, rows_inserted, rows_updated,
       rows_changed, (SELECT count(*) FROM air_readings) + rows_inserted AS rows_total
FROM o, k
"""

UPSERT_WEATHER_SUMMARY_SQL = f"""
WITH o AS (
  SELECT count(*) AS rows_read, count(*) FILTER (WHERE dt IS NULL) AS rows_dropped,
         count(*) FILTER (WHERE dt IS NOT NULL AND (station_code IS NULL OR length(station_code) > 10)) AS rows_quarantined,
         coalesce(sum(CASE WHEN dt IS NOT NULL AND station_code IS NOT NULL AND length(station_code) <= 10 THEN
           (coalesce(isnan(temp_c) OR isinf(temp_c), false))::INT + (coalesce(isnan(umid_pct) OR isinf(umid_pct), false))::INT
         + (coalesce(isnan(press_hpa) OR isinf(press_hpa), false))::INT
         + (coalesce(isnan(wind_dir_deg) OR isinf(wind_dir_deg), false))::INT
         + (coalesce(isnan(wind_vel_mps) OR isinf(wind_vel_mps), false))::INT
         + (coalesce(isnan(rain_mm) OR isinf(rain_mm), false))::INT END), 0) AS values_nulled
  FROM weather_incoming),
d AS ({DEDUPE_WEATHER_BATCH_SQL}),
k AS (
  SELECT count(*) AS keys_submitted, sum(n_rows) AS rows_submitted,
         count(*) FILTER (WHERE s.station_code IS NULL) AS rows_inserted,
         count(*) FILTER (WHERE s.station_code IS NOT NULL) AS rows_updated
  FROM d LEFT JOIN weather_readings s USING (station_code, dt))
SELECT rows_read, rows_dropped, rows_quarantined, rows_submitted, keys_submitted, rows_inserted, rows_updated,
       values_nulled, (SELECT count(*) FROM weather_readings) + rows_inserted AS rows_total
FROM o, k
"""

TOUCHED_MONTHS_SQL = f"""
WITH d AS ({DEDUPE_AIR_BATCH_SQL}),
k AS (SELECT CAST(date_trunc('month', d.dt) AS DATE) AS month, s.station_code IS NOT NULL AS stored
      FROM d LEFT JOIN air_readings s USING (station_code, dt, pollutant)),
m AS (SELECT month, count(*) FILTER (WHERE NOT stored) AS keys_new, count(*) FILTER (WHERE stored) AS keys_existing
      FROM k GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS rows_stored FROM air_readings GROUP BY 1)
SELECT m.month, keys_new, keys_existing, coalesce(rows_stored, 0) AS rows_stored FROM m LEFT JOIN s USING (month)
"""

READING_CHANGES_SQL = f"""
WITH d AS ({DEDUPE_AIR_BATCH_SQL})
SELECT station_code, dt, pollutant, CASE WHEN s.dt IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       s.station_name AS old_station_name, d.station_name AS new_station_name, s.value AS old_value, d.value AS new_value,
       s.unit AS old_unit, d.unit AS new_unit
FROM d LEFT JOIN air_readings s USING (station_code, dt, pollutant)
WHERE s.dt IS NULL OR d.station_name IS DISTINCT FROM s.station_name OR d.value IS DISTINCT FROM s.value
   OR d.unit IS DISTINCT FROM s.unit
"""
