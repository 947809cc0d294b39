"""Raw semicolon-separated air exports: cells, headers, layouts and long rows.

Each export is one row holding the downloaded file as Latin-1 bytes.  Bodies are
decoded and split with array functions, so one narrow stage turns every export
into cells or long readings without a shuffle and without a Python worker.
Every file is read by its own header, which keeps files with different column
orders from being read through one shared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import size_or_zero
from ..functions.numbers import decimal_comma_number
from ..functions.text import header_name, label_before_unit, unit_in_parens
from ..functions.times import parse_day_first, parse_iso_then_month_first
from ..schemas import EXPORT_ID_NAMES
from .tables import spread

ENCODING = "ISO-8859-1"
SEPARATOR = ";"


def _lines(body: Column) -> Column:
    """Decoded lines: split at LF, one trailing CR removed, empty lines skipped."""
    raw = F.split(F.decode(body, ENCODING), "\n", -1)
    return F.filter(F.transform(raw, lambda ln: F.regexp_replace(ln, "\r$", "")), lambda ln: ln != "")


def _cells(line: Column) -> Column:
    return F.split(line, SEPARATOR, -1)


def with_lines(exports: DataFrame) -> DataFrame:
    """Add ``lines`` (array of text lines, header first) and drop the raw body."""
    return spread(exports).withColumn("lines", _lines(F.col("body"))).drop("body")


def scan_air_export_cells(exports: DataFrame) -> DataFrame:
    """One row per export, line and cell: line 0 is the header, data lines count from 1."""
    lines = with_lines(exports).select("export_id", F.posexplode("lines").alias("line_no", "line"))
    return lines.select(
        "export_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.posexplode(_cells(F.col("line"))).alias("column_no", "cell"),
    ).withColumn("column_no", F.col("column_no").cast("int"))


def _layout(lines: Column) -> dict[str, Column]:
    """Header-derived columns of one export: names, time rule, time positions and column roles."""
    raw = _cells(F.try_element_at(lines, F.lit(1)))
    names = F.transform(raw, header_name)

    def has(n: str) -> Column:
        return F.coalesce(F.array_contains(names, F.lit(n)), F.lit(False))

    rule = (
        F.when(has("data") & has("hora"), F.lit("data_hora"))
        .when(has("datahora"), F.lit("datahora"))
        .otherwise(F.lit("first_column"))
    )
    data_pos = (F.array_position(names, F.lit("data")) - 1).cast("int")
    hora_pos = (F.array_position(names, F.lit("hora")) - 1).cast("int")
    datahora_pos = (F.array_position(names, F.lit("datahora")) - 1).cast("int")
    return {
        "raw_names": raw,
        "names": names,
        "time_rule": rule,
        "data_pos": data_pos,
        "hora_pos": hora_pos,
        "time_pos": F.when(rule == "datahora", datahora_pos).otherwise(F.lit(0)),
    }


def _role(name: Column, pos: Column, rule: Column, data_pos: Column, hora_pos: Column, time_pos: Column) -> Column:
    is_time = F.when(rule == "data_hora", (pos == data_pos) | (pos == hora_pos)).otherwise(pos == time_pos)
    return (
        F.when(is_time, F.lit("time"))
        .when(name.isin(*EXPORT_ID_NAMES), F.lit("identifier"))
        .when((name == "") | (label_before_unit(name) == ""), F.lit("skipped"))
        .otherwise(F.lit("pollutant"))
    )


def with_layout(exports: DataFrame) -> DataFrame:
    """Add the header analysis of each export, still one row per export."""
    df = with_lines(exports)
    lay = _layout(F.col("lines"))
    df = df.select("*", *[c.alias(k) for k, c in lay.items()])
    roles = F.transform(
        F.col("names"),
        lambda n, i: F.named_struct(
            F.lit("column_no"), i.cast("int"),
            F.lit("name"), n,
            F.lit("role"), _role(n, i, F.col("time_rule"), F.col("data_pos"), F.col("hora_pos"), F.col("time_pos")),
        ),
    )
    return df.withColumn("columns", roles)


def normalize_headers(exports: DataFrame) -> DataFrame:
    """One row per export and header cell: raw and normalised name, role, pollutant and unit."""
    df = with_layout(exports).select(
        "export_id", "raw_names", F.posexplode("columns").alias("i", "c")
    )
    is_pollutant = F.col("c.role") == "pollutant"
    return df.select(
        "export_id",
        F.col("c.column_no").cast("int").alias("column_no"),
        F.try_element_at(F.col("raw_names"), F.col("i") + 1).alias("raw_name"),
        F.col("c.name").alias("name"),
        F.col("c.role").alias("role"),
        F.when(is_pollutant, label_before_unit(F.col("c.name"))).alias("pollutant"),
        F.when(is_pollutant, unit_in_parens(F.col("c.name"))).alias("unit"),
    )


def header_layouts(exports: DataFrame) -> DataFrame:
    """One row per distinct header layout with its time rule, export count and first export."""
    df = with_layout(exports).select(
        F.array_join(F.col("names"), SEPARATOR).alias("layout"), "time_rule", "export_id"
    )
    return df.groupBy("layout").agg(
        F.first("time_rule").alias("time_rule"),
        F.count("*").alias("n_exports"),
        F.min("export_id").alias("first_export_id"),
    )


def _timed_lines(exports: DataFrame) -> tuple[DataFrame, Column]:
    """Exports with their pollutant columns, and the array of their data lines, each split and its time parsed once."""
    df = with_layout(exports)
    pollutant_cols = F.transform(
        F.filter(F.col("columns"), lambda c: c["role"] == "pollutant"),
        lambda c: F.named_struct(
            F.lit("column_no"), c["column_no"],
            F.lit("pollutant"), label_before_unit(c["name"]),
            F.lit("unit"), unit_in_parens(c["name"]),
        ),
    )

    def cell_at(cells: Column, position: str) -> Column:
        return F.when(F.col(position) >= 0, F.try_element_at(cells, F.col(position) + 1))

    two_columns = F.col("time_rule") == "data_hora"

    def timed(line: Column) -> Column:
        cells = line["cells"]
        text = F.when(
            two_columns, F.concat(cell_at(cells, "data_pos"), F.lit(" "), cell_at(cells, "hora_pos"))
        ).otherwise(cell_at(cells, "time_pos"))
        return F.struct(line["line_no"].alias("line_no"), cells.alias("cells"), text.alias("time_text"))

    def dated(line: Column) -> Column:
        text = line["time_text"]
        dt = F.when(two_columns, parse_day_first(text)).otherwise(parse_iso_then_month_first(text))
        return F.struct(line["line_no"].alias("line_no"), line["cells"].alias("cells"), text.alias("time_text"), dt.alias("dt"))

    lines = F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    lines = F.transform(lines, lambda line, i: F.struct((i + 1).alias("line_no"), _cells(line).alias("cells")))
    return df.withColumn("pollutant_cols", pollutant_cols), F.transform(F.transform(lines, timed), dated)


def _data_lines(exports: DataFrame, parsed: bool) -> DataFrame:
    """One row per data line whose time parses (``parsed``) or does not, with the export's pollutant columns.

    Lines are filtered inside their export's array, so that only wanted ones become rows.
    """
    df, lines = _timed_lines(exports)
    lines = F.filter(lines, lambda line: line["dt"].isNotNull() == parsed)
    # explode_outer: for explode, Spark would evaluate the whole array a second time to skip empty ones
    return df.select(
        "export_id", "station_code", "station_name", "fetched_at", "pollutant_cols",
        F.explode_outer(lines).alias("line"),
    ).where(F.col("line").isNotNull()).select(
        "export_id", "station_code", "station_name", "fetched_at", "pollutant_cols", "line.*")


def parse_air_exports(exports: DataFrame) -> DataFrame:
    """Long air rows: one per parsed data line and pollutant column, empty cells included.

    Also carries ``fetched_at`` so callers can order rows for the upsert.
    """
    df = _data_lines(exports, parsed=True)
    # Pair each pollutant column with its cell first, so the explode carries one cell, not the whole line.
    cells = F.col("cells")
    df = df.withColumn("pc", F.transform(
        "pollutant_cols",
        lambda pc: F.named_struct(
            F.lit("column_no"), pc["column_no"], F.lit("pollutant"), pc["pollutant"], F.lit("unit"), pc["unit"],
            F.lit("cell"), F.try_element_at(cells, pc["column_no"] + 1),
        ),
    ))
    df = df.select(
        "export_id", "line_no", "station_code", "station_name", "fetched_at", "dt", F.explode("pc").alias("pc"),
    )
    return df.select(
        "export_id",
        "line_no",
        F.col("pc.column_no").cast("int").alias("column_no"),
        "station_code",
        "station_name",
        "dt",
        F.col("pc.pollutant").alias("pollutant"),
        decimal_comma_number(F.col("pc.cell")).alias("value"),
        F.col("pc.unit").alias("unit"),
        "fetched_at",
    )


def export_load_order(rows: DataFrame) -> Column:
    """Arrival order of parsed export rows: export time and id, then column, then line.

    A later column beats a later line, as in a column-major unpivot.
    """
    return F.struct(
        rows["fetched_at"].alias("t"),
        F.lit("export").alias("feed"),
        rows["export_id"].cast("bigint").alias("id"),
        rows["column_no"].cast("bigint").alias("p1"),
        rows["line_no"].cast("bigint").alias("p2"),
        F.lit(None).cast("string").alias("stream"),
    )


def unparsed_export_lines(exports: DataFrame) -> DataFrame:
    """Data lines dropped because their time does not parse, with the text that was read."""
    return _data_lines(exports, parsed=False).select("export_id", "line_no", "time_text")


def export_load_counts(exports: DataFrame) -> DataFrame:
    """Per export: data lines, lines dropped for bad time, pollutant columns, rows submitted, NULL values.

    Everything is counted inside the export's own row: no line becomes a row, and nothing is shuffled.
    """
    df, lines = _timed_lines(exports)

    def null_values(line: Column) -> Column:
        """How many of the line's values are NULL; NULL for a line that is dropped."""
        empty = F.filter("pollutant_cols", lambda c: decimal_comma_number(F.try_element_at(line["cells"], c["column_no"] + 1)).isNull())
        return F.when(line["dt"].isNotNull(), F.size(empty))

    counted = df.select("export_id", size_or_zero(F.col("pollutant_cols")).cast("int").alias("pollutant_columns"),
                        F.coalesce(F.transform(lines, null_values), F.array().cast("array<int>")).alias("nulls"))
    submitted = F.filter("nulls", lambda n: n.isNotNull())
    return counted.select(
        "export_id",
        F.size("nulls").cast("bigint").alias("data_lines"),
        (F.size("nulls") - F.size(submitted)).cast("bigint").alias("dropped_lines"),
        "pollutant_columns",
        (F.size(submitted).cast("bigint") * F.col("pollutant_columns")).alias("rows_submitted"),
        F.aggregate(submitted, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("null_values"),
    )


def export_body_duplicates(exports: DataFrame) -> DataFrame:
    """Exports whose body repeats an earlier export's body byte for byte.

    Bodies are compared by length and SHA-256 digest, so no body leaves its task.
    """
    keyed = exports.select(
        "export_id", "fetched_at", F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("n_bytes"),
    )
    arrived = F.struct("fetched_at", "export_id")
    first = keyed.groupBy("digest", "n_bytes").agg(
        F.min(arrived).alias("first"), F.count("*").alias("n")
    ).where(F.col("n") > 1)
    return keyed.join(first, ["digest", "n_bytes"]).where(arrived > F.col("first")).select(
        "export_id", F.col("first.export_id").alias("first_export_id"), "fetched_at"
    )
