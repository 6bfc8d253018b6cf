"""Loading feed CSV files into raw tables: one-off loads and a file stream.

``load_feeds`` reads every file of each feed folder once (a first load);
``stream_new_files`` keeps a Structured Streaming file source per feed so each
newly arrived file is loaded exactly once across runs.  Both split accepted
rows from malformed records, append accepted rows to the feed's raw table as
one ingest batch and keep the malformed records, with their file, in a
quarantine table the raw readers never see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources import csv_feed
from orderlake.sources.feeds import LANDING_FEEDS
from orderlake.sources.storage import overwrite_partitions, path_exists
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.incremental import process_new_rows


def _load(wh: Warehouse, feed: str, records: DataFrame, load_ts: dt.datetime, ingest_batch: str) -> dict:
    # Materialised once: the split reads the malformed-record column on its own.
    stored = records.checkpoint()
    good, _ = csv_feed.split_tolerant(stored)
    table = LANDING_FEEDS[feed]
    wh.land_raw(table, csv_feed.with_defaults(good, table, load_ts), ingest_batch)
    rejects = stored.filter(F.col(csv_feed.CORRUPT).isNotNull()).select(
        F.lit(feed).alias("feed"), "source_file", F.col(csv_feed.CORRUPT).alias("record_text"),
        F.lit(ingest_batch).alias("ingest_batch"))
    overwrite_partitions(rejects, f"{wh.root}/_quarantine/csv_rejects", ("ingest_batch",))
    counts = stored.agg(F.count_if(F.col(csv_feed.CORRUPT).isNull()).alias("accepted"),
                        F.count_if(F.col(csv_feed.CORRUPT).isNotNull()).alias("rejected")).first()
    return {"feed": feed, "accepted": counts["accepted"], "rejected": counts["rejected"]}


def load_feeds(wh: Warehouse, landing_root: str, load_ts: dt.datetime, ingest_batch: str,
               feeds=tuple(LANDING_FEEDS), feed_folder: str = "{feed}") -> DataFrame:
    """Load every CSV file under each feed's folder; accepted and rejected counts per feed.

    ``feed_folder`` names a feed's folder under ``landing_root``; a feed without a folder is left out.
    """
    out = []
    for feed in feeds:
        path = f"{landing_root.rstrip('/')}/{feed_folder.format(feed=feed)}"
        if not path_exists(wh.spark, path):
            continue
        records = csv_feed.read_csv_feed(wh.spark, path, feed)
        out.append(_load(wh, feed, records, load_ts, ingest_batch))
    return wh.spark.createDataFrame([(r["feed"], r["accepted"], r["rejected"]) for r in out],
                                    "feed string, accepted bigint, rejected bigint")


def stream_new_files(wh: Warehouse, landing_root: str, feed: str, load_ts: dt.datetime | None = None) -> None:
    """Load the feed's files that arrived since the last run, each exactly once."""
    path = f"{landing_root.rstrip('/')}/{feed}"
    stream = csv_feed.with_source_file(
        wh.spark.readStream.schema(csv_feed.feed_schema(feed)).options(**csv_feed.csv_options()).csv(path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load(wh, feed, csv_feed.with_null_tokens(batch), load_ts or wh.now(), f"csv-{feed}-{batch_id:08d}")

    process_new_rows(stream, wh.checkpoint(f"csv_{feed}"), handle)

