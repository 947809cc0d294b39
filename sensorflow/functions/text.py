"""Text cleaning: edge white space, header names, pollutant labels and units."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators that Python also strips.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_edges(c: Column) -> Column:
    """Remove white space at both ends (tabs and no-break spaces too, unlike ``trim``)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def header_name(raw: Column) -> Column:
    """Normalise a header cell: strip, lower-case, each space turned into '_'."""
    return F.replace(F.lower(strip_edges(raw)), F.lit(" "), F.lit("_"))


def label_before_unit(name: Column) -> Column:
    """The text of a header name before its first '(', stripped."""
    return strip_edges(F.regexp_extract(name, r"^([^(]*)", 1))


def unit_in_parens(name: Column) -> Column:
    """The text inside a header name's first parentheses, stripped; NULL if absent or empty."""
    return F.nullif(strip_edges(F.regexp_extract(name, r"^[^(]*\(([^)]*)\)", 1)), F.lit(""))


def normalize_label(c: Column) -> Column:
    """A pollutant label as stored: edge white space removed, lower-cased."""
    return F.lower(strip_edges(c))


def fold_label(c: Column) -> Column:
    """Lower-case, drop accents (NFD, combining marks removed) and keep letters and digits.

    Spark has no Unicode decomposition built in, so this runs as an Arrow-batched
    helper.  Callers apply it to distinct labels only, never to every reading.
    The function is built here so that it travels to executors by value.
    """

    def fold(labels: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            decomposed = unicodedata.normalize("NFD", s.lower())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch) and ch.isalnum())

        return labels.map(one)

    return F.pandas_udf(fold, "string")(c)
