"""Stored tables: where they live and how they are written.

A warehouse is a folder with one sub-folder per layer (``raw``, ``silver``,
``gold``) and a ``_state`` folder for stream checkpoints and run records.
Paths always come from the caller or from the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("raw", "silver", "gold")

# Ids are random hexadecimal text, which the default codec leaves at full length.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` in this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for stored tables")
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, purpose: str) -> str:
    """A fresh warehouse folder under the shared root for one job run."""
    return f"{shared_root(spark)}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse}/{layer}/{name}"


def state_path(warehouse: str, *parts: str) -> str:
    return "/".join([warehouse, "_state", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def completed_at(spark: SparkSession, path: str) -> int:
    """When the last write of a table finished, in milliseconds; -1 if none did or one is under way."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else -1


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet; a whole-table overwrite unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; a replayed batch overwrites itself."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; an absent table reads as empty when a schema is given."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a result and return the stored copy; this also cuts the lineage."""
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)
