"""Keep one row per key, deterministically.

The survivor is chosen with a grouped ``min`` over a sort struct, so the work
is a partial aggregate on each map task before the shuffle: a key that holds a
large share of all rows is reduced to one row per task before it moves, and
no group is ever buffered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.clock import epoch_micros

def _newest_first(c: Column) -> Column:
    """A number that sorts the latest time first."""
    return -epoch_micros(c)


def _descending(df: DataFrame, name: str) -> Column:
    kind = dict(df.dtypes)[name]
    if kind.startswith("timestamp"):
        return _newest_first(F.col(name))
    return -F.col(name)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (),
               newest: str | None = None) -> DataFrame:
    """One row per ``keys`` value (NULL is one key).

    With ``newest``, only rows of the key's latest ``newest`` time compete.
    Among those, the smallest by ``order_by`` wins, ascending with NULLs last;
    a name written ``-name`` (a number or time) sorts descending.  The
    remaining columns break any further tie, so the result is repeatable.

    The sort struct holds each column once: values are read back from their
    sort keys, and only columns sorted in negated form travel a second time.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    parts: list[Column] = []
    value_at: dict[str, str] = {}

    def add(expr: Column) -> str:
        name = f"k{len(parts)}"
        parts.append(expr.alias(name))
        return name

    if newest is not None:
        add(F.col(newest).isNull())
        add(_newest_first(F.col(newest)))
    for c in order_by:
        name = c.lstrip("-")
        add(F.col(name).isNull())
        if c.startswith("-"):
            add(_descending(df, name))
        else:
            value_at.setdefault(name, add(F.col(name)))
    for c in payload:
        if c not in value_at and c != newest and c not in [o.lstrip("-") for o in order_by]:
            add(F.col(c).isNull())
            value_at[c] = add(F.col(c))
    for c in payload:
        if c not in value_at:
            value_at[c] = add(F.col(c))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{value_at[c]}").alias(c) for c in payload]).select(*df.columns)


def duplicate_key_values(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (NULL counts as a value), with their row count."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))
