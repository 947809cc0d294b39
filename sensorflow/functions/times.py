"""Zone-less time parsing and bucketing.

A string must first match an explicit pattern; its fields are then reordered
into 'yyyy-M-d H:mm[:ss]' and cast to ``timestamp_ntz``.  The cast never goes
through the session zone, and impossible dates or hours (31/02, 24:00) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy H:mm[:ss], day first.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?$"
# M/d/yyyy H:mm[:ss], month first.
MONTH_FIRST = DAY_FIRST
# yyyy-MM-dd[ HH:mm[:ss]]
ISO_LOCAL = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
# yyyy-MM-dd HH:mm exactly
ISO_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
# ISO 8601 date-time with an optional fraction and an optional offset or Z.
ISO_OFFSET = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(:[0-9]{2})?(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _parse(c: Column, pattern: str, canonical: str) -> Column:
    """Match ``pattern``, rewrite the match as ``canonical`` and cast it to timestamp_ntz."""
    return F.when(c.rlike(pattern), F.regexp_replace(c, pattern, canonical).try_cast("timestamp_ntz"))


def parse_day_first(c: Column) -> Column:
    """Parse 'd/M/yyyy H:mm[:ss]'."""
    return _parse(c, DAY_FIRST, "$3-$2-$1 $4:$5$6")


def parse_month_first(c: Column) -> Column:
    """Parse 'M/d/yyyy H:mm[:ss]'."""
    return _parse(c, MONTH_FIRST, "$3-$1-$2 $4:$5$6")


def parse_iso_local(c: Column) -> Column:
    """Parse 'yyyy-MM-dd[ HH:mm[:ss]]'."""
    return F.when(c.rlike(ISO_LOCAL), c.try_cast("timestamp_ntz"))


def parse_iso_minute(c: Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm'."""
    return F.when(c.rlike(ISO_MINUTE), c.try_cast("timestamp_ntz"))


def parse_iso_then_month_first(c: Column) -> Column:
    """ISO first, then month-first: the single-column time rule."""
    return F.coalesce(parse_iso_local(c), parse_month_first(c))


def parse_iso_offset(c: Column) -> Column:
    """ISO 8601 date-time; any offset or Z is dropped and the wall clock kept at whole seconds."""
    return _parse(c, ISO_OFFSET, "$1-$2-$3 $4:$5$6")


def hour_of(dt: Column) -> Column:
    """The calendar hour holding a zone-less time (built from its fields, so no zone is involved)."""
    return F.make_timestamp_ntz(F.year(dt), F.month(dt), F.dayofmonth(dt), F.hour(dt), F.lit(0), F.lit(0))


def month_of(dt: Column) -> Column:
    """The first day of the calendar month holding a time."""
    return F.trunc(dt.cast("date"), "month")


def day_of(dt: Column) -> Column:
    """The calendar day holding a time."""
    return dt.cast("date")


def epoch_micros(dt: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time, free of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), dt)
