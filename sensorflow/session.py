"""Session settings and shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_UTC = "UTC"
_made: list[str] = []


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Stored times are zone-less wall clocks (``timestamp_ntz``).  Functions that
    go through the session zone (``date_format`` on instants, ``current_date``)
    must not shift them across a daylight-saving gap.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != _UTC:
        spark.conf.set("spark.sql.session.timeZone", _UTC)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give a session setting another value for the duration of a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, staging copies and run output.

    It is read from ``spark.checkpoint.dir`` (the setting every executor can
    reach), falling back to the SparkContext's checkpoint folder.  A node-local
    temporary folder is never used, because executors can be lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "(stores, staging copies and stream checkpoints live there)"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one run."""
    path = f"{shared_dir(spark)}/sensorflow/{label}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def run_dirs() -> list[str]:
    """Every folder that ``run_dir`` gave out in this process, oldest first.

    They hold intermediate tables, which returned DataFrames go on reading.
    Nothing removes them; delete them once those results are written elsewhere.
    """
    return list(_made)


def recommended_settings(total_cores: int) -> dict[str, str]:
    """Session settings the jobs are tuned for on a cluster with ``total_cores`` task slots.

    Adaptive execution re-plans joins and aggregations at run time from real
    sizes: it coalesces small shuffle partitions, splits skewed join
    partitions (a busy station or a crowded hour), and broadcasts a side only
    when its measured size is under the threshold.  Three shuffle partitions
    per core is a starting point that adaptive execution then merges; 256 MB
    file splits keep scan tasks large enough for wide Parquet row groups.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": _UTC,
    }
