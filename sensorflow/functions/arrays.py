"""Array helpers that behave the same whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_or_null(arr: Column) -> Column:
    """The length of an array, NULL for a NULL array (``size`` gives -1 there when ANSI mode is off)."""
    return F.when(arr.isNotNull(), F.size(arr))


def size_or_zero(arr: Column) -> Column:
    """The length of an array, 0 for a NULL array."""
    return F.coalesce(size_or_null(arr), F.lit(0))
