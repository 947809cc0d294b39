"""Report writers: small CSV reports with a header, and the one-line correlation text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as CSV with a header.

    ``single_file`` gathers the rows into one file; use it only for small
    aggregates (counts, ranges, per-pollutant summaries, hourly series).
    Reports in several files grow with the data and are compressed (gzip).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("compression", "none" if single_file else "gzip").csv(path)


def write_text_line(lines: DataFrame, path: str) -> bool:
    """Write a one-column text result as UTF-8; write nothing and return False if it is empty."""
    if lines.limit(1).count() == 0:
        return False
    lines.coalesce(1).write.mode("overwrite").text(path)
    return True
