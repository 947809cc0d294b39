"""The analysis run: every report file and the data behind each chart and dashboard card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.aggregates import (
    date_ranges_transposed, hourly_mean, pollutant_overview, table_counts, top_pollutants,
)
from ..operators.joins import complete_pairs
from ..operators.stats import corr_line, pollutant_temp_corr
from ..sources.reports import write_csv_report, write_text_line

LISTING_SCHEMA = "report string, path string, written boolean"


def write_report_files(air: DataFrame, weather: DataFrame, out_dir: str) -> list[tuple[str, str, bool]]:
    """Write the count, date-range and pollutant-overview reports as CSV files with headers."""
    out_dir = out_dir.rstrip("/")
    done = []
    for name, df in [
        ("00_counts", table_counts(air, weather)),
        ("01_date_ranges", date_ranges_transposed(air, weather)),
        ("02_pollutant_overview", pollutant_overview(air)),
    ]:
        write_csv_report(df, f"{out_dir}/{name}")
        done.append((name, f"{out_dir}/{name}", True))
    return done


def profile_report(air: DataFrame, weather: DataFrame, out_dir: str, pollutant: str = "pm2_5") -> list[tuple[str, str, bool]]:
    """Write every report of the analysis run.

    Small aggregates are written as single CSV files; the pairs for the scatter
    chart are written in parallel because they grow with the data.  The
    correlation line is written only when there are complete pairs.
    """
    out_dir = out_dir.rstrip("/")
    done = write_report_files(air, weather, out_dir)
    write_csv_report(top_pollutants(air), f"{out_dir}/02a_top_pollutants")
    done.append(("02a_top_pollutants", f"{out_dir}/02a_top_pollutants", True))
    write_csv_report(hourly_mean(air, pollutant), f"{out_dir}/03_hourly_series")
    done.append(("03_hourly_series", f"{out_dir}/03_hourly_series", True))
    write_csv_report(complete_pairs(air, weather, pollutant), f"{out_dir}/04_pairs", single_file=False)
    done.append(("04_pairs", f"{out_dir}/04_pairs", True))
    wrote = write_text_line(corr_line(pollutant_temp_corr(air, weather, pollutant)), f"{out_dir}/04_corr")
    done.append(("04_corr", f"{out_dir}/04_corr", wrote))
    return done


def listing(spark: SparkSession, done: list[tuple[str, str, bool]]) -> DataFrame:
    """The written reports as a DataFrame."""
    return spark.createDataFrame(done, LISTING_SCHEMA)
