"""Reading raw (bronze) tables.

A folder of raw tables holds one Parquet table per feed, named after the
table (``raw_orders.parquet`` and so on), every data column text plus
``_load_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.feeds import RAW_COLUMNS


def raw_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, columns in feed order.  Other stored tables read the same way."""
    df = spark.read.parquet(raw_path(tables_dir, name))
    if name in RAW_COLUMNS:
        df = df.select(*RAW_COLUMNS[name], "_load_ts")
    return df


class RawTables:
    """Lazy access to the raw tables of one folder: ``raw.orders`` reads raw_orders."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def __getattr__(self, short: str) -> DataFrame:
        if short.startswith("_"):
            raise AttributeError(short)
        return self.table(short if short.startswith(("raw_", "landing", "task")) else f"raw_{short}")
