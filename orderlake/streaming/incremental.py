"""Consuming only the rows that arrived since the last run.

``process_new_rows`` is the one way the library reads a stored table
incrementally: a Structured Streaming file source over the table's folder, a
checkpoint that remembers which files were consumed, ``availableNow`` so a run
takes what is there and stops, and a function that receives each micro-batch
with its batch id.  Handlers write their output keyed by that id, so when the
engine replays a batch after a failure the output is replaced, not doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_new_rows(stream: DataFrame, checkpoint: str, handle: BatchHandler,
                   output_mode: str = "append") -> StreamingQuery:
    """Start handing the new rows of ``stream`` to ``handle``; returns the running query."""
    return (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def process_new_rows(stream: DataFrame, checkpoint: str, handle: BatchHandler,
                     output_mode: str = "append") -> None:
    """Hand every row that arrived since the last run to ``handle`` and wait until done."""
    start_new_rows(stream, checkpoint, handle, output_mode).awaitTermination()
