"""Session settings the jobs are designed for.

The library never changes a session on its own.  ``recommended_settings``
returns the settings a cluster deployment should start with, and
``apply_missing`` sets those the session does not set yet (runtime-settable
SQL settings only).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` task slots.

    Shuffle partitions start at three per core (adaptive execution coalesces
    small ones and splits skewed ones); with ``input_bytes`` given they are
    raised so that a partition holds about 128 MiB.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (128 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Broadcast only what the planner measured as small; never by hint.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        # Keyed stream state (dedup keys, running totals) in RocksDB, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "zstd",
    }


def apply_missing(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set the given settings that the session leaves unset; returns what was set."""
    applied = {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
                applied[key] = value
            except Exception:  # static settings can only be given when the session starts
                continue
    return applied
