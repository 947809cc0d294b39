"""Write an intermediate table once, in the folder all executors share, and go on from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.session import run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from Parquet.

    Costly rows are then computed once however often they are used, the plan
    starts anew, and a lost executor takes nothing with it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
