"""Strict parsing of feed text into typed values.

Silver tables fail a batch on text that does not parse rather than loading
a NULL in its place.  The checks below raise in every ANSI setting, so the
behaviour does not depend on the session.  ``is_valid_*`` give the same
judgement as a boolean for validation reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _ts_value(c: Column) -> Column:
    """The time written as yyyy-MM-dd HH:mm:ss, or NULL when the text is not one.

    The shape test makes the lenient text-to-timestamp cast strict; the cast
    itself rejects impossible dates and never consults a time zone.
    """
    return F.when(c.rlike(_TS_SHAPE), c.try_cast("timestamp_ntz"))


def is_valid_ts(c: Column) -> Column:
    """True when ``c`` is a real calendar time written as yyyy-MM-dd HH:mm:ss."""
    return _ts_value(c).isNotNull()


def is_valid_double(c: Column) -> Column:
    """True when ``c`` is a decimal number."""
    return c.rlike(_NUMBER_SHAPE) & c.try_cast("double").isNotNull()


def is_valid_long(c: Column) -> Column:
    """True when ``c`` is a decimal number that rounds to a 64-bit integer."""
    return c.rlike(_NUMBER_SHAPE) & c.try_cast("decimal(38,0)").try_cast("long").isNotNull()


def _parsed_or_fail(c: Column, parsed: Column, what: str) -> Column:
    # coalesce evaluates the parse once and reaches the error only for text that failed.
    fail = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), c)))
    return F.coalesce(parsed, fail)


def parse_ts(c: Column, name: str = "time") -> Column:
    """Parse yyyy-MM-dd HH:mm:ss into TIMESTAMP_NTZ; bad text fails the query.

    The value is the wall-clock time as written, in every session setting.
    """
    return _parsed_or_fail(c, _ts_value(c), name)


def parse_long(c: Column, name: str = "integer") -> Column:
    """Parse a decimal number, rounded half away from zero ('2.0' is 2, '2.5' is 3)."""
    return _parsed_or_fail(c, F.when(c.rlike(_NUMBER_SHAPE), c.try_cast("decimal(38,0)").try_cast("long")), name)


def parse_double(c: Column, name: str = "number") -> Column:
    """Parse a decimal number into a double; other text, NaN and infinities included, fails the query."""
    return _parsed_or_fail(c, F.when(c.rlike(_NUMBER_SHAPE), c.try_cast("double")), name)
