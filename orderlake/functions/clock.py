"""Time arithmetic on TIMESTAMP_NTZ that never consults the session time zone.

Spark's ``timestamp_diff`` casts TIMESTAMP_NTZ to a zoned timestamp first, so
a span across a daylight-saving change in the session zone gains or loses an
hour.  These helpers work from the calendar date and the wall-clock time of
day, which are the same in every zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DATE = "1970-01-01"


def _seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight as an exact decimal (microseconds kept)."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(12,6)") + F.date_part(F.lit("SECOND"), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (exact decimal); NULL when either is NULL."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("decimal(20,6)")
    return days * 86400 + _seconds_of_day(end) - _seconds_of_day(start)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, as a long."""
    return (seconds_between(F.lit(_EPOCH_DATE).cast("timestamp_ntz"), ts) * 1_000_000).cast("long")


def truncate_hour(ts: Column) -> Column:
    """The wall-clock hour that holds ``ts``, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
