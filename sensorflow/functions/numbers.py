"""Lenient number parsing: junk becomes NULL instead of an ANSI error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits and an optional '.' fraction; nothing else counts as a number.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Spark's spelling of a very small or large JSON number that is read as text, as in 2.0E-5.
JSON_EXPONENT = r"^-?[1-9]\.[0-9]+E-?[0-9]+$"


def plain_number(c: Column) -> Column:
    """The double spelled by a plain decimal string; NULL for anything else.

    The guard matters: a bare cast would accept '1d', '0x1p3', 'NaN' or 'Infinity'.
    """
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def json_number(c: Column) -> Column:
    """The double of a JSON number read as text, or of a plain decimal string; NULL for anything else."""
    return F.when(c.rlike(PLAIN_DECIMAL) | c.rlike(JSON_EXPONENT), c.try_cast("double"))


def decimal_comma_number(c: Column, decimal: str = ",", thousands: str = ".") -> Column:
    """Read a locale-formatted number: every thousands mark removed, the decimal mark made '.'.

    With the defaults a dot is always a thousands separator, so '1.234,5' is
    1234.5 and '12.5' is 125.
    """
    return plain_number(F.translate(c, decimal + thousands, "."))


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~(F.isnan(c) | c.isin(float("inf"), float("-inf"))), c)


def is_nonfinite(c: Column) -> Column:
    """True for NaN or an infinity, false otherwise (NULL counts as finite)."""
    return F.coalesce(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(False))
