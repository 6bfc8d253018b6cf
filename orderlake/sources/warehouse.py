"""A warehouse folder: raw, silver and report tables plus stream state.

Layout under the root::

    raw/<raw table>/ingest_batch=<id>/       all-text feed rows and _load_ts
    silver/<fact or dim_products>/batch_id=<n>/   rows written by stream batch n
    silver/dim_customers_histories/batch_id=<n>/  whole histories of the customers that stream batch n touched
    gold/<report>/copy_<0 or 1>/    the newer complete copy is the report
    _quarantine/<table>/
    _state/checkpoints/<stream>/, _state/<log table>/

Raw tables are appended one ingest batch at a time, and every silver write
replaces whole partitions, so a replayed stream batch or load rewrites the
same rows instead of adding copies.  Silver partitions follow stream batches
rather than load times: a daily run gives one partition per day, while a
backfill of many small loads does not explode into many tiny files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, _parse_datatype_string

from orderlake.sources.feeds import RAW_COLUMNS, SILVER_SCHEMAS, raw_schema
from orderlake.sources.raw import read_raw
from orderlake.sources.storage import (
    completed_at,
    new_warehouse,
    overwrite_partitions,
    path_exists,
    read_table,
    write_table,
)

CUSTOMER_HISTORIES = "dim_customers_histories"

# Partitions that no stream batch owns have negative ids, so a stream's first batch never replaces them.
BACKFILL_BATCH = -1


def _with_column(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, StringType(), True)])


def _with_long(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, LongType(), True)])


def latest_of_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows that the latest batch stored for each value of ``key`` (NULL is a value)."""
    newest = F.max("batch_id").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")


# What tells which report rows a stored row takes part in.
CHANGED_KEYS = {"order_id": "string", "purchase_ts": "timestamp_ntz", "product_id": "string", "seller_id": "string",
                "customer_id": "string", "payment_type": "string"}


def changed_keys(table: str, rows: DataFrame) -> DataFrame:
    """The table's name and the report keys of its rows; keys that the table lacks are NULL."""
    return rows.select(F.lit(table).alias("table_name"), *(
        F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in CHANGED_KEYS.items()))


class Warehouse:
    """Tables of one warehouse root; every method takes and returns DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(spark, new_warehouse(spark, purpose))

    # --- paths ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_state/checkpoints/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    # --- raw -----------------------------------------------------------------
    def raw_schema(self, table: str) -> StructType:
        return _with_column(raw_schema(table), "ingest_batch")

    def land_raw(self, table: str, rows: DataFrame, ingest_batch: str) -> None:
        """Store rows of a raw table as one ingest batch; storing the batch again replaces it."""
        if table == "raw_sellers" and path_exists(self.spark, f"{self.path('raw', table)}/ingest_batch={ingest_batch}"):
            self._note_replaced_rows(table, self.read_raw(table))
        cols = [*RAW_COLUMNS[table], "_load_ts"]
        out = rows.select(*cols).withColumn("ingest_batch", F.lit(ingest_batch))
        overwrite_partitions(out, self.path("raw", table), ("ingest_batch",))

    def land_tables(self, tables_dir: str, tables=tuple(RAW_COLUMNS), ingest_batch: str = "initial") -> None:
        """Register raw tables from a folder as this warehouse's first ingest batch."""
        for t in tables:
            self.land_raw(t, read_raw(self.spark, tables_dir, t), ingest_batch)

    def read_raw(self, table: str) -> DataFrame:
        """The rows of a raw table, without those that a corrected load has replaced."""
        rows = read_table(self.spark, self.path("raw", table), self.raw_schema(table))
        if path_exists(self.spark, self._replaced(table)):
            # One row per load and ingest batch that was ever corrected: Spark broadcasts it by its size.
            gone = self.spark.read.schema("_load_ts timestamp_ntz, ingest_batch string, replaced_by string").parquet(
                self._replaced(table)).drop("replaced_by")
            rows = rows.join(gone, ["_load_ts", "ingest_batch"], "left_anti").select(*rows.columns)
        return rows.drop("ingest_batch")

    def _replaced(self, table: str) -> str:
        return self.state(f"replaced_loads/{table}")

    def replace_loads(self, table: str, rows: DataFrame, ingest_batch: str) -> None:
        """Store corrected loads as one ingest batch, in place of all rows the table has with their load times.

        What was stored stays on disk but is no longer read; streams see only
        the new rows.  Doing this again changes nothing.
        """
        self.land_raw(table, rows, ingest_batch)
        stored = read_table(self.spark, self.path("raw", table), self.raw_schema(table))
        loads = stored.filter(F.col("ingest_batch") == ingest_batch).select("_load_ts").distinct()
        gone = (stored.filter(F.col("ingest_batch") != ingest_batch).join(loads, "_load_ts", "left_semi")
                .select("_load_ts", "ingest_batch", F.lit(ingest_batch).alias("replaced_by")).distinct())
        if table == "raw_sellers":
            self._note_replaced_rows(table, self.read_raw(table))
        overwrite_partitions(gone, self._replaced(table), ("replaced_by",))

    def stream_raw(self, table: str) -> DataFrame:
        """New rows of a raw table as a stream (files are picked up once each)."""
        self.ensure(self.path("raw", table), self.raw_schema(table), ("ingest_batch",))
        return (self.spark.readStream.schema(self.raw_schema(table))
                .parquet(self.path("raw", table)).drop("ingest_batch"))

    def ensure(self, path: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Create an empty table at ``path`` if nothing is stored there yet."""
        if not path_exists(self.spark, path):
            write_table(self.spark.createDataFrame([], schema), path, "overwrite", partition_by)

    # --- silver --------------------------------------------------------------
    def write_silver(self, name: str, rows: DataFrame, batch_id: int) -> int:
        """Replace partition ``batch_id`` of a silver table, also by no rows; returns the rows written."""
        part = f"{self.path('silver', name)}/batch_id={batch_id}"
        if path_exists(self.spark, part):
            table = "dim_customers" if name == CUSTOMER_HISTORIES else name
            self._note_replaced_rows(table, self.spark.read.schema(SILVER_SCHEMAS[table]).parquet(part))
        obs = Observation(f"{name}_rows_{batch_id}")
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        out = counted.withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(out, self.path("silver", name), ("batch_id",))
        written = int(obs.get.get("rows", 0))
        if not written and path_exists(self.spark, part):
            # A partition overwrite leaves partitions alone that the new rows do not name.
            write_table(self.spark.createDataFrame([], rows.schema), part)
        return written

    def _note_replaced_rows(self, table: str, rows: DataFrame) -> None:
        """Remember which report rows may lose something when stored rows are replaced."""
        write_table(changed_keys(table, rows).distinct(), self.state("replaced_rows"), "append")

    def stream_changed_keys(self) -> DataFrame:
        """Report keys of silver rows and raw sellers as a stream: of rows as they are stored, and of those replaced."""
        noted = _parse_datatype_string("table_name string, " + ", ".join(f"{n} {t}" for n, t in CHANGED_KEYS.items()))
        self.ensure(self.state("replaced_rows"), noted)
        out = changed_keys("raw_sellers", self.stream_raw("raw_sellers")).union(
            self.spark.readStream.schema(noted).parquet(self.state("replaced_rows")))
        for table, columns in SILVER_SCHEMAS.items():
            path = self.path("silver", CUSTOMER_HISTORIES if table == "dim_customers" else table)
            schema = _with_long(columns, "batch_id")
            self.ensure(path, schema, ("batch_id",))
            # A batch that is repeated may name files that have been replaced since; the new ones follow.
            stored = self.spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(path)
            out = out.union(changed_keys(table, stored))
        return out

    def read_silver_batches(self, name: str) -> DataFrame:
        """A fact table (or dim_products) with the ``batch_id`` of the partition holding each row."""
        schema = _with_long(SILVER_SCHEMAS[name], "batch_id")
        return read_table(self.spark, self.path("silver", name), schema)

    def read_silver(self, name: str) -> DataFrame:
        if name == "dim_customers":
            return self.read_dim_customers()
        return self.read_silver_batches(name).drop("batch_id")

    # A stream batch stores the whole history of every customer it touches, so
    # loads may arrive late, again or corrected.  A customer's history is the one
    # that the latest batch stored; a row without a start says that none is left.

    def write_customer_histories(self, batch_id: int, histories: DataFrame) -> None:
        """Replace what batch ``batch_id`` stored; ``histories`` holds all versions of each of its customers."""
        columns = [f.name for f in SILVER_SCHEMAS["dim_customers"].fields]
        self.write_silver(CUSTOMER_HISTORIES, histories.select(*columns), batch_id)

    def last_customer_batch(self) -> int | None:
        return self._customer_batches().agg(F.max("batch_id")).first()[0]

    def backfilled_customers(self) -> DataFrame | None:
        """The versions that were stored without raw rows, or None."""
        path = f"{self.path('silver', CUSTOMER_HISTORIES)}/batch_id={BACKFILL_BATCH}"
        return self.spark.read.schema(SILVER_SCHEMAS["dim_customers"]).parquet(path) if path_exists(self.spark, path) else None

    def _customer_batches(self) -> DataFrame:
        schema = _with_long(SILVER_SCHEMAS["dim_customers"], "batch_id")
        return read_table(self.spark, self.path("silver", CUSTOMER_HISTORIES), schema)

    def read_dim_customers(self, below: int | None = None) -> DataFrame:
        """Every customer version with its validity interval and current flag, optionally as before batch ``below``."""
        stored = self._customer_batches()
        if below is not None:
            stored = stored.filter(F.col("batch_id") < below)
        return latest_of_key(stored, "customer_id").filter(F.col("dw_start_ts").isNotNull()).drop("batch_id")

    # --- reports and logs ----------------------------------------------------
    # A report is written beside its current copy, which readers keep until the
    # new one is complete.  Columns that start with '_' only serve storage.

    def _report_copies(self, name: str) -> list[tuple[int, str]]:
        """(completion time, path) of a report's two copies, the current one last."""
        paths = [f"{self.path('gold', name)}/copy_{i}" for i in (0, 1)]
        return sorted((completed_at(self.spark, p), p) for p in paths)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a report entirely, in one step for its readers, and return the stored copy."""
        write_table(df, self._report_copies(name)[0][1], "overwrite")
        return self.read_report(name)

    def has_report(self, name: str) -> bool:
        return self._report_copies(name)[1][0] >= 0

    def report_location(self, name: str) -> str:
        """The folder of a report's current copy."""
        return self._report_copies(name)[1][1]

    def read_report(self, name: str, storage_columns: bool = False) -> DataFrame:
        rows = self.spark.read.parquet(self.report_location(name))
        return rows if storage_columns else rows.select(*(c for c in rows.columns if not c.startswith("_")))

    def append_log(self, name: str, rows: DataFrame) -> None:
        write_table(rows, self.state(name), "append")

    def now(self) -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
