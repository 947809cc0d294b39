"""Remove passages of lines that already stood in an earlier document or further up.

Every three consecutive lines form a window.  Windows overlap, so a repeated
passage of any length of at least three lines is covered without a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged

WINDOW = 3


def _windows(text: Column, size: int) -> Column:
    """array<struct<lines, k1, k2>>: the line numbers and a 128-bit key of every window of non-blank lines."""
    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    keys = F.transform(F.filter(numbered, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(x["line"], F.lit(1)).alias("b")))

    def window(hashed: Column, i: Column) -> Column:
        part = F.slice(hashed, i, F.lit(size))
        return F.struct(part["at"].alias("lines"), F.xxhash64(part["a"]).alias("k1"), F.xxhash64(part["b"]).alias("k2"))

    # the outer transform, over one element, names the hashed lines, so that they are computed once
    return F.flatten(F.transform(F.array(keys), lambda hashed: F.when(
        F.size(hashed) >= size,
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashed) - (size - 1), F.lit(1))),
                    lambda i: window(hashed, i))).otherwise(F.array())))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with every later occurrence of a repeated window of ``size`` lines cut from ``text``.

    Occurrences are ordered by doc_id, then by place in the text; the first one
    stays.  A line goes when any later occurrence covers it.  Lines are
    compared without outer blanks; blank lines belong to no window and stay.
    The result has the columns of ``docs`` and one row per row of ``docs``.

    - A null or empty text, or one of fewer than ``size`` lines, stays as it is.
    - Rows that repeat both doc_id and text count as one document and come out alike.
    - A null doc_id sorts before all others.
    - Other columns pass through, whatever their names; an empty table stays empty.
    """
    packed = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("text")).alias("doc"))
    windows = staged(packed.select("doc", F.explode(_windows(F.col("row.text"), size)).alias("w"))
                     .select("doc", "w.*"), "line-windows")
    place = F.struct("doc", "lines")
    # written first, so that Spark can split the join where one window is very frequent
    repeated = staged(windows.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first != last").drop("last"), "repeated-windows")
    later = windows.join(repeated, ["k1", "k2"]).where(place > F.col("first"))
    covered = later.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("covered"))
    joined = packed.join(covered.withColumnRenamed("doc", "cut"), F.col("doc").eqNullSafe(F.col("cut")), "left")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered")
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    # the outer transform names the lines; the set difference keeps a long text's cost linear
    kept = F.transform(F.array(F.split("row.text", "\n")), rest)[0]
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
