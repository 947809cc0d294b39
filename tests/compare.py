"""Compare a Spark result with expected rows as multisets, floats rounded, NaN taken as NULL."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(t: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in t)


def assert_rows(spark_df, columns: list[str], expected: list[tuple], digits: int = 6) -> None:
    """The Spark DataFrame has ``columns`` and holds exactly the ``expected`` rows."""
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not bad, bad[:5]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on DuckDB; return the column names and rows as Python values."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def is_sorted(df, columns: list[str]) -> bool:
    keys = [tuple(r[c] for c in columns) for r in df.collect()]
    return keys == sorted(keys)
