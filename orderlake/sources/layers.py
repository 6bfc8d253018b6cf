"""The warehouse in Spark's catalog: one namespace per layer, every table under its own name, and a data dictionary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.gold import REPORT_TABLES
from orderlake.sources.feeds import RAW_COLUMNS, SILVER_SCHEMAS, raw_schema
from orderlake.sources.storage import path_exists
from orderlake.sources.warehouse import CUSTOMER_HISTORIES, Warehouse

LAYER_NAMES = ("raw", "silver", "gold")


def _columns_ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def declared_tables(wh: Warehouse) -> list[tuple[str, str, str, str]]:
    """(layer, table, column DDL, partition column) for every table a warehouse declares."""
    out = []
    for t in RAW_COLUMNS:
        out.append(("raw", t, _columns_ddl(raw_schema(t)) + ", `ingest_batch` string", "ingest_batch"))
    for t, schema in SILVER_SCHEMAS.items():
        name = CUSTOMER_HISTORIES if t == "dim_customers" else t
        out.append(("silver", name, _columns_ddl(schema) + ", `batch_id` bigint", "batch_id"))
    return out


def declare_layers(spark: SparkSession, wh: Warehouse, namespace: str) -> DataFrame:
    """Create ``<namespace>_raw``, ``_silver`` and ``_gold`` and declare the tables if absent.

    Reports are declared where their current copy is.  ``dim_customers`` is a view of the histories that are still valid.  Existing
    namespaces and tables are left as they are.  Returns one row per declared
    table with its layer, qualified name and location (NULL for the view).
    """
    rows = []
    for layer in LAYER_NAMES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}_{layer}` LOCATION '{wh.root}/{layer}'")
    for layer, table, cols, part in declared_tables(wh):
        name = f"`{namespace}_{layer}`.`{table}`"
        location = wh.path(layer, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY (`{part}`) LOCATION '{location}'")
        rows.append((layer, f"{namespace}_{layer}.{table}", location))
    for report, cols in REPORT_TABLES.items():
        location = wh.report_location(report)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}_gold`.`{report}` ({cols}) USING parquet LOCATION '{location}'")
        rows.append(("gold", f"{namespace}_gold.{report}", location))
    columns = ", ".join(f"`{f.name}`" for f in SILVER_SCHEMAS["dim_customers"].fields)
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{namespace}_silver`.`dim_customers` AS SELECT {columns} FROM ("
              f"SELECT *, max(batch_id) OVER (PARTITION BY customer_id) AS newest "
              f"FROM `{namespace}_silver`.`{CUSTOMER_HISTORIES}`) WHERE batch_id = newest AND dw_start_ts IS NOT NULL")
    rows.append(("silver", f"{namespace}_silver.dim_customers", None))
    return spark.createDataFrame(rows, "layer string, table_name string, location string")


def publish_tables(spark: SparkSession, wh: Warehouse, namespace: str) -> None:
    """Let the declared tables show what the warehouse stores now: new partitions, and each report's current copy."""
    for layer, table, _, _ in declared_tables(wh):
        if path_exists(spark, wh.path(layer, table)):
            spark.catalog.recoverPartitions(f"{namespace}_{layer}.{table}")
    for report in REPORT_TABLES:
        name = f"{namespace}_gold.{report}"
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{wh.report_location(report)}'")
        spark.catalog.refreshTable(name)


def data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per column of every table in the namespaces: position, type, the table's rows and those where it is filled.

    Columns and types come from the catalog; partition columns, which only
    serve storage, are left out, as are the stored histories behind
    ``dim_customers``.  Each table is read once.
    """
    def columns_of(layer: str, table: str) -> DataFrame:
        name = f"{namespace}_{layer}.{table}"
        columns = [c for c in spark.catalog.listColumns(name) if not c.isPartition]
        counts = spark.table(name).agg(F.count(F.lit(1)).alias("rows"), *(F.count(F.col(f"`{c.name}`")).alias(f"filled_{i}")
                                                                         for i, c in enumerate(columns, 1)))
        described = F.array(*(F.struct(F.lit(c.name).alias("column_name"), F.lit(i).alias("position"),
                                       F.lit(c.dataType).alias("data_type"), F.col("rows").alias("row_count"),
                                       F.col(f"filled_{i}").alias("filled")) for i, c in enumerate(columns, 1)))
        return counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(described))

    tables = [(layer, t.name) for layer in LAYER_NAMES for t in spark.catalog.listTables(f"{namespace}_{layer}")
              if t.name != CUSTOMER_HISTORIES and not t.isTemporary]
    return reduce(DataFrame.unionByName, (columns_of(*t) for t in tables))
