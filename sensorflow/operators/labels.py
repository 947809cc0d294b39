"""Give spellings of one pollutant a common label in the stored air table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_label
from ..schemas import AIR_COLUMNS, AIR_KEYS


def common_labels(air: DataFrame) -> DataFrame:
    """(old_pollutant, name, n_rows) of labels that are spellings of one another.

    The name is the spelling with the most readings, the first in code point
    order among equals.  A label without letters and digits stays alone.
    """
    labels = air.groupBy(F.col("pollutant").alias("old_pollutant")).agg(F.count("*").alias("n_rows"))
    group = Window.partitionBy("folded")
    # Spark would check a condition on the folded text for every reading; one on the count needs each label folded once
    return labels.withColumn("folded", fold_label(F.col("old_pollutant"))).select(
        "old_pollutant", "n_rows", F.count(F.nullif("folded", F.lit(""))).over(group).alias("spellings"),
        F.first("old_pollutant").over(group.orderBy(F.desc("n_rows"), "old_pollutant")).alias("name"),
    ).where("spellings > 1").drop("spellings")


def merge_label_variants(air: DataFrame, labels: DataFrame) -> DataFrame:
    """``air`` under the common ``labels``, one row per key, with each row's ``old_pollutant``.

    Of rows that then share a key the one created last stays whole; among
    equals the one that had the common name, then the first old label.  Only
    readings of respelled pollutants are shuffled.
    """
    # among rows created at once the greatest turn wins
    turn = F.row_number().over(Window.partitionBy("name").orderBy(F.col("old_pollutant") == F.col("name"), F.desc("old_pollutant")))
    # a few spellings, whatever the number of readings: readings stay where they are to find theirs
    names = F.broadcast(labels.select("old_pollutant", "name", turn.alias("turn")))
    rows = air.withColumn("old_pollutant", F.col("pollutant"))
    alone = rows.join(names, "old_pollutant", "left_anti")
    shared = rows.join(names, "old_pollutant").withColumn("pollutant", F.col("name"))
    # the greatest row wins: no creation time comes first, the latest last; every value is shuffled once
    rest = [c for c in (*AIR_COLUMNS, "old_pollutant") if c not in (*AIR_KEYS, "created_at")]
    kept = shared.groupBy(*AIR_KEYS).agg(F.max(F.struct("created_at", "turn", *rest)).alias("row")).select(*AIR_KEYS, "row.*")
    return alone.select(*AIR_COLUMNS, "old_pollutant").unionByName(kept.drop("turn"))


def relabel_report(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Per old label: rows that got another name, and rows given up to another row of their key."""
    left = merged.groupBy("old_pollutant").agg(F.count("*").alias("n_left"))
    n_left = F.coalesce("n_left", F.lit(0))
    return labels.join(left, "old_pollutant", "left").select(
        "old_pollutant", F.col("name").alias("pollutant"),
        F.when(F.col("old_pollutant") != F.col("name"), n_left).otherwise(0).alias("rows_relabelled"),
        (F.col("n_rows") - n_left).alias("rows_given_up"))


# Reference SQL (DuckDB dialect), used by the tests.
MERGE_LABEL_VARIANTS_SQL = """
WITH l AS (SELECT pollutant, count(*) AS n, regexp_replace(strip_accents(lower(pollutant)), '[^\\p{L}\\p{N}]', '', 'g') AS folded
           FROM air_readings GROUP BY 1),
m AS (SELECT pollutant AS old, CASE WHEN folded = '' THEN pollutant ELSE
        first_value(pollutant) OVER (PARTITION BY folded ORDER BY n DESC, pollutant) END AS name FROM l)
SELECT station_code, station_name, dt, name AS pollutant, value, unit, valid_flag, source, created_at, old AS old_pollutant
FROM air_readings a JOIN m ON a.pollutant = m.old
QUALIFY row_number() OVER (PARTITION BY station_code, dt, name ORDER BY created_at DESC NULLS LAST, old <> name, old) = 1
"""
