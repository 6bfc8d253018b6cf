"""Builders of small raw tables for tests; every value they produce is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.feeds import RAW_COLUMNS, raw_schema


def raw(spark: SparkSession, table: str, rows: list[dict], load_ts: dt.datetime) -> DataFrame:
    """A raw table from dicts of text values; missing columns are NULL."""
    cols = RAW_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) + (r.get("_load_ts", load_ts),) for r in rows]
    return spark.createDataFrame(data, raw_schema(table))


T0 = dt.datetime(2023, 1, 2, 2, 0, 0)
T1 = dt.datetime(2023, 1, 3, 2, 0, 0)
T2 = dt.datetime(2023, 1, 4, 2, 0, 0)
T3 = dt.datetime(2023, 1, 5, 2, 0, 0)
