"""A keyed table stored as Parquet, one folder per calendar month and load.

    <path>/data/load=<id>/month=<month>/...    rows, written once and never changed
    <path>/state/version=<n>/                  which load holds each month after the n-th change

An upsert reads only the months its batch touches, merges them with the batch,
writes them once into a folder of their own, and then publishes a new version
of the state.  Readers see the table before or after a load, never half of it,
and a load that fails leaves the table as it was.  Two writers at once can't
both publish: the second finds its version taken and fails.  Each stored row
keeps the arrival order of its last applied version, so replays and
out-of-order micro-batches leave the table as a single ordered load would.

With ``station_buckets`` above 1 each month is split by a hash bucket of the
station code as well, so a correction for a few stations rewrites only their
buckets of the touched months instead of the whole network's month.

Replaced folders stay, for readers of older versions; ``superseded`` lists them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from ..functions.times import month_of
from ..operators.merge import ORDER_TYPE, air_defaults, merge_keyed, weather_defaults, with_order
from ..schemas import AIR_KEYS, AIR_REPLACED, AIR_SCHEMA, WEATHER_KEYS, WEATHER_MEASURES, WEATHER_SCHEMA
from ..session import setting

PARTITION = "month"
BUCKET = "station_bucket"
# Rows of a month that one task of an upsert merges, and the most rows that a file holds.
PIECE_ROWS = 500_000
# Size of the files that one task of an upsert reads.  A row takes a few bytes in a file but hundreds in memory,
# so a task with files of the usual 128 MB would have to put its rows on disk before it shuffles them.
READ_BYTES = 16 * 1024 * 1024
PIECE = "_piece"
# Month files that one task keeps open; rows of further months are sorted first.
OPEN_FILES = 64
# One row per month (and station bucket); every row repeats the table's row count.
STATE = "month date, station_bucket int, load string, rows_total bigint"


@dataclass
class UpsertReport:
    """What one upsert did to the store."""

    keys_submitted: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_stale: int = 0
    months_rewritten: list = field(default_factory=list)


class TableStore:
    """One keyed table under ``path``; see the module notes for its layout."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], replaced: list[str],
                 schema: StructType, defaults, station_buckets: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.replaced = replaced
        self.columns = schema.names
        self._defaults = defaults
        self.station_buckets = station_buckets
        self.partitions = [PARTITION] + ([BUCKET] if station_buckets > 1 else [])
        order = StructType.fromDDL(f"load_order {ORDER_TYPE}")
        self._schema = StructType([*schema.fields, *order.fields]).add(PARTITION, DateType())
        if station_buckets > 1:
            self._schema = self._schema.add(BUCKET, IntegerType())

    @classmethod
    def air(cls, spark: SparkSession, path: str, station_buckets: int = 1) -> "TableStore":
        return cls(spark, path, AIR_KEYS, AIR_REPLACED, AIR_SCHEMA, air_defaults, station_buckets)

    @classmethod
    def weather(cls, spark: SparkSession, path: str, station_buckets: int = 1) -> "TableStore":
        return cls(spark, path, WEATHER_KEYS, WEATHER_MEASURES, WEATHER_SCHEMA, weather_defaults, station_buckets)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(PARTITION, month_of(F.col("dt")))
        if self.station_buckets > 1:
            df = df.withColumn(BUCKET, F.pmod(F.xxhash64("station_code"), F.lit(self.station_buckets)).cast("int"))
        return df

    # State -------------------------------------------------------------------

    def version(self) -> int:
        """Number of the newest published version."""
        files = self.spark.read.schema(STATE).parquet(f"{self.path}/state").inputFiles()
        return max(int(re.search(r"/version=(\d+)/", f)[1]) for f in files)

    def _state(self, version: int) -> list[Row]:
        """The months (and station buckets) of a version: as many as the calendar span holds, whatever the data."""
        return self.spark.read.schema(STATE).parquet(f"{self.path}/state/version={version}").collect()

    def _publish(self, version: int, state: list[Row]) -> None:
        """Make ``state`` the table, in one file that appears whole."""
        self.spark.createDataFrame(state, STATE).coalesce(1).write.parquet(f"{self.path}/state/version={version}")

    def _folder(self, part: Row) -> str:
        bucket = f"/{BUCKET}={part[BUCKET]}" if self.station_buckets > 1 else ""
        return f"{self.path}/data/load={part['load']}/{PARTITION}={part[PARTITION]}{bucket}"

    def _rows(self, state: list[Row]) -> DataFrame:
        if not state:
            return self.spark.createDataFrame([], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._folder, state)).select(*self._schema.names)

    # Reading -----------------------------------------------------------------

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of the newest (or the given) version, with ``load_order`` and the partition columns."""
        return self._rows(self._state(self.version() if version is None else version))

    def table(self) -> DataFrame:
        """The table as users see it: its own columns only."""
        return self.read().select(*self.columns)

    def changes(self, before: int, after: int) -> DataFrame:
        """Keys that version ``after`` has new or with other values than the earlier version ``before``.

        ``change`` is 'inserted' or 'updated'; each replaceable column comes with
        its old and new value.  NULL equals NULL.  Only folders that the loads
        in between replaced are read: the others hold the same rows.  Of their
        new rows only those that came with a load, and so have an arrival
        order, are looked up among the old ones.
        """
        old, new = self._state(before), self._state(after)
        shared = {self._folder(p) for p in old} & {self._folder(p) for p in new}
        was, now = (self._rows([p for p in state if self._folder(p) not in shared]).select(*self.keys, F.struct(*self.replaced).alias(name), "load_order")
                    for state, name in ((old, "old"), (new, "new")))
        was, now = was.drop("load_order"), now.where("load_order is not null").drop("load_order")
        both = now.join(was.withColumn("known", F.lit(True)), self.keys, "left")
        known = F.col("known").isNotNull()
        return both.where(~known | ~F.col("old").eqNullSafe(F.col("new"))).select(
            *self.keys, F.when(known, F.lit("updated")).otherwise(F.lit("inserted")).alias("change"),
            *(F.col(side)[c].alias(f"{side}_{c}") for c in self.replaced for side in ("old", "new")))

    def count(self) -> int:
        """Rows of the table, as counted by its loads."""
        return max((p["rows_total"] for p in self._state(self.version())), default=0)

    def superseded(self) -> list[str]:
        """Folders that only older versions read; delete them once no reader needs those versions."""
        states = self.spark.read.schema(STATE).parquet(f"{self.path}/state").select(PARTITION, BUCKET, "load").distinct()
        current = set(map(self._folder, self._state(self.version())))
        return sorted(set(map(self._folder, states.collect())) - current)

    def quarantine_path(self) -> str:
        return f"{self.path}_quarantine"

    # Writing -----------------------------------------------------------------

    def _write(self, rows: DataFrame) -> str:
        """Write rows with their partition columns as a new load."""
        load = f"l{uuid.uuid4().hex}"
        writer = rows.write.option("maxRecordsPerFile", PIECE_ROWS)
        writer.partitionBy(*self.partitions).parquet(f"{self.path}/data/load={load}")
        return load

    def _counted(self, rows: DataFrame) -> tuple[DataFrame, Observation]:
        """``rows``, which tell their number (``n``) and partitions (``parts``) once they are written.

        There is at most one partition per calendar month (and station bucket), whatever the number of rows.
        """
        seen = Observation()
        return rows.observe(seen, F.count("*").alias("n"), F.collect_set(F.struct(*self.partitions)).alias("parts")), seen

    def _write_unsorted(self, rows: DataFrame) -> tuple[str, Observation]:
        """Write rows where they are: each task keeps a file open per month, so that nothing is shuffled or sorted.

        A table split by station as well has too many parts for that; its rows are brought together by part.
        Returns the load with what ``_counted`` saw of it.
        """
        if self.station_buckets > 1:
            rows, seen = self._counted(rows.hint("rebalance", *map(F.col, self.partitions)))
            return self._write(rows), seen
        rows, seen = self._counted(rows)
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            return self._write(rows), seen

    def create(self, rows: DataFrame, has_copies: bool = False) -> "TableStore":
        """Write an initial table into the store; fails if the store exists.

        ``rows`` holds one row per key.  With ``has_copies`` repeated keys are
        first reduced to one row each, which takes another shuffle of the table.
        """
        if has_copies:
            rows = rows.dropDuplicates(self.keys)
        df = with_order(rows.select(*self.columns, *(["load_order"] if "load_order" in rows.columns else [])))
        load, seen = self._write_unsorted(self._with_partitions(df))
        total, parts = seen.get["n"], seen.get["parts"]
        self._publish(0, [Row(p[0], p[1] if len(p) > 1 else None, load, total) for p in parts])
        return self

    def write_quarantine(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Write rows held back by validation, with their reason, beside the table, in a part for each load."""
        part = load_id or uuid.uuid4().hex
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path()}/load={part}")

    def staging_dir(self) -> str:
        """A new hidden folder inside the store for one run's intermediate files."""
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write ``rows`` to ``folder`` and read them back: later steps no longer recompute them."""
        rows.write.option("maxRecordsPerFile", PIECE_ROWS).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def remove_staging(self, folder: str) -> None:
        """Delete a staging folder made by this store in the same run."""
        _remove_own_folder(self.spark, folder)

    def _piece(self, pieces: int, tasks: int) -> Column:
        """Number of the task that merges a row: each month (and station bucket) has ``pieces`` tasks of its own.

        A month is split by station and day, so that a station with very many readings is spread over all of them.
        """
        part = F.year("dt").cast("bigint") * 12 + F.month("dt")
        if self.station_buckets > 1:
            part = part * self.station_buckets + F.col(BUCKET)
        piece = part * pieces + F.pmod(F.xxhash64("station_code", F.to_date("dt")), F.lit(pieces))
        return F.pmod(piece, F.lit(tasks)).cast("int")

    def upsert(self, batch: DataFrame, load_time: Column | None = None) -> UpsertReport:
        """Merge a collapsed batch (one row per key, with ``load_order``) into the store."""
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", READ_BYTES):
            return self._upsert(batch, load_time if load_time is not None else F.current_timestamp())

    def _upsert(self, batch: DataFrame, load_time: Column) -> UpsertReport:
        staging = self.staging_dir()
        # The collapsed batch is written first: the months that it touches decide how it is merged.
        batch, seen = self._counted(self._with_partitions(batch))
        batch = self.stage(batch, f"{staging}/batch")
        submitted = seen.get["n"]
        touched = {(p[0], p[1] if self.station_buckets > 1 else None) for p in seen.get["parts"]}
        if not touched:
            self.remove_staging(staging)
            return UpsertReport()
        version = self.version()
        state = self._state(version)
        total = max((p["rows_total"] for p in state), default=0)
        stored = self._rows([p for p in state if (p[PARTITION], p[BUCKET]) in touched])
        # A month is merged in pieces, each small enough for one task.
        pieces = 1 + (total // max(1, len(state)) + submitted // len(touched)) // PIECE_ROWS
        tasks = pieces * len(touched)
        stored, batch = (rows.withColumn(PIECE, self._piece(pieces, tasks)) for rows in (stored, batch))
        merged = merge_keyed(stored, batch, self.keys, self.replaced, self._defaults(load_time),
                             [*self.partitions, PIECE], tasks)
        seen = Observation("upsert")
        merged = merged.observe(seen, *(F.count_if(F.col("_action") == a).alias(a) for a in ("inserted", "updated", "stale")))
        load = self._write(merged.drop("_action", PIECE))
        counts = seen.get
        total += counts["inserted"]
        kept = [(p[PARTITION], p[BUCKET], p["load"]) for p in state if (p[PARTITION], p[BUCKET]) not in touched]
        self._publish(version + 1, [Row(*p, total) for p in kept + [(*t, load) for t in touched]])
        self.remove_staging(staging)
        return UpsertReport(
            keys_submitted=counts["inserted"] + counts["updated"] + counts["stale"],
            rows_inserted=counts["inserted"],
            rows_updated=counts["updated"] + counts["stale"],
            rows_stale=counts["stale"],
            months_rewritten=sorted({str(month) for month, _ in touched}),
        )


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created, through the cluster file system."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
