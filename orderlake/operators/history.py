"""Versioned (type 2) history of a tracked location.

A batch row opens a new version when its key has no current version or when
the tracked columns differ from the current ones, comparing NULL as a value.
Because an unchanged row leaves the current values equal to its own, the
current values after any row are that row's values.  A new version therefore
starts exactly where a row differs from the previous row of its key, so the
whole history is one ordered pass per key (``lag`` and ``lead`` over a window)
instead of one merge per batch.  After keep-first dedup a key has at most one
row per load batch, so a key's window is bounded by the number of batches, not
by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _same(cols: Sequence[str], prefix: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def location_versions(rows: DataFrame, key: str, tracked: Sequence[str], at: str,
                      carried: Sequence[str] = ()) -> DataFrame:
    """Versions from ``rows`` (one per key and ``at`` time), applied in time order.

    Output: key, carried, tracked, is_current, dw_start_ts, dw_end_ts, then
    ``_has_previous`` and ``previous_<tracked>`` (the values of the version before).
    """
    w = Window.partitionBy(key).orderBy(at)
    lagged = rows
    for c in tracked:
        lagged = lagged.withColumn(f"_prev_{c}", F.lag(c).over(w))
    lagged = lagged.withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    versions = lagged.filter(~F.col("_has_prev") | ~_same(tracked, "_prev_"))
    end = F.lead(at).over(w)
    previous = [F.lag(c).over(w).alias(f"previous_{c}") for c in tracked]
    return versions.select(
        key, *carried, *tracked,
        end.isNull().alias("is_current"),
        F.col(at).alias("dw_start_ts"),
        end.alias("dw_end_ts"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_previous"),
        *previous,
    )
