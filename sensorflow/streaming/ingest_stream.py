"""Keep the stored tables current from streams of landed payloads or batch rows.

Each micro-batch goes through the same staged, validated, collapsed upsert as
a batch load (``foreachBatch``).  Because every stored row remembers the
arrival order of its last applied version, the final table does not depend on
how the input is split into micro-batches or in what order they arrive, and
replaying a micro-batch after a restart changes nothing.  No watermark or
``dropDuplicates`` is used: late corrections of any age must still apply, and
the last version, not the first, must win.  The only state is the checkpoint
and the table itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import month_of
from ..operators.aggregates import hourly_mean
from ..plans.ingest import (
    air_candidates_from_batch, air_candidates_from_exports, air_candidates_from_latest,
    load_candidates, weather_candidates_from_batch, weather_candidates_from_payloads,
)
from ..sources.store import PARTITION, TableStore


def read_landed(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                file_pattern: str | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landed in the folder ``path``.

    ``file_pattern`` restricts the files read (a glob on file names), for a
    folder that holds other tables too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` of ``folder``, stored either as one file or as a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return read_landed(spark, folder, static.schema, max_files_per_trigger, f"{name}.parquet")
    return read_landed(spark, path, static.schema, max_files_per_trigger)


def upsert_stream(stream: DataFrame, store: TableStore, to_candidates: Callable[[DataFrame], DataFrame],
                  table_name: str, checkpoint: str, interval: str | None = None,
                  after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a query that upserts every micro-batch of ``stream`` into ``store``.

    With ``interval`` (for example '60 minutes') it runs on a fixed schedule;
    without it, it processes what is available and stops.
    """

    # the checkpoint folder stays with a stream over restarts, so it names the stream
    name = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        load_candidates(store, to_candidates(batch), table_name, name, f"{name}-{epoch_id}")
        if after_batch is not None:
            after_batch(batch, epoch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def stream_air_exports(stream: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Upsert landed raw air exports into the air store."""
    return upsert_stream(stream, store, air_candidates_from_exports, "air_readings", checkpoint, interval)


def stream_latest_docs(stream: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Upsert landed latest-readings documents into the air store."""
    return upsert_stream(stream, store, air_candidates_from_latest, "air_readings", checkpoint, interval)


def stream_weather_payloads(stream: DataFrame, store: TableStore, checkpoint: str,
                            interval: str | None = None) -> StreamingQuery:
    """Upsert landed weather payloads into the weather store."""
    return upsert_stream(stream, store, weather_candidates_from_payloads, "weather_readings", checkpoint, interval)


def stream_air_incoming(stream: DataFrame, store: TableStore, checkpoint: str, interval: str | None = None,
                        after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Apply air upsert-batch rows (with ``seq``) as they arrive."""
    return upsert_stream(stream, store, air_candidates_from_batch, "air_readings", checkpoint, interval, after_batch)


def stream_weather_incoming(stream: DataFrame, store: TableStore, checkpoint: str,
                            interval: str | None = None) -> StreamingQuery:
    """Apply weather upsert-batch rows (with ``seq``) as they arrive."""
    return upsert_stream(stream, store, weather_candidates_from_batch, "weather_readings", checkpoint, interval)


class HourlySeries:
    """The hourly mean of one pollutant, kept as Parquet partitioned by month.

    It is always recomputed from the upserted air table, never from the raw
    stream, so a redelivered or corrected reading counts once with its final
    value.  After each micro-batch only the months the batch touched are
    recomputed and replaced.
    """

    def __init__(self, spark: SparkSession, path: str, pollutant: str = "pm2_5"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pollutant = pollutant

    def refresh(self, air_store: TableStore, months: list | None = None) -> None:
        air = air_store.read()
        if months is not None:
            if not months:
                return
            air = air.where(F.col(PARTITION).isin(months))
        series = hourly_mean(air, self.pollutant).withColumn(PARTITION, month_of(F.col("hr")))
        (series.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("hr", "avg_value").orderBy("hr")

    def after_batch(self, air_store: TableStore) -> Callable[[DataFrame, int], None]:
        """A micro-batch hook that refreshes the months the batch's rows fall in."""

        def hook(batch: DataFrame, epoch_id: int) -> None:
            # The distinct months of one micro-batch: bounded by the calendar span it covers.
            months = [r[0] for r in batch.where(F.col("dt").isNotNull()).select(month_of(F.col("dt"))).distinct().collect()]
            self.refresh(air_store, months)

        return hook
