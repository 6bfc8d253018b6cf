"""Daily silver refresh: each raw table is consumed as a stream of new files.

Every silver table has its own Structured Streaming query over its raw table
with ``trigger(availableNow=True)`` and its own checkpoint, so a run consumes
exactly the rows that arrived since the last run, and a stopped run resumes
where it left off.  A micro-batch of a fact table or the product dimension only
says which loads (``_load_ts``) arrived: their rows are rebuilt from the raw table
into the partition named by the batch id, and other stream partitions give up
what they held of these loads.  So a batch that the engine replays, a raw batch
that is stored again and a load that arrives in pieces all leave each row once.

A load with text that does not parse is set aside and reported; storing it
again in a corrected form loads it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from orderlake.functions import ntz_literal, nullify
from orderlake.operators import location_versions
from orderlake.plans import silver
from orderlake.plans.audit import CAST_CHECKS
from orderlake.plans.history_reports import history_changes, history_integrity
from orderlake.sources.storage import read_table
from orderlake.sources.warehouse import BACKFILL_BATCH, CUSTOMER_HISTORIES, Warehouse
from orderlake.streaming.held_loads import holding_rows, note_release, quarantine, without_quarantined
from orderlake.streaming.incremental import start_new_rows

# Silver table -> the raw table it consumes.
SOURCES = {
    "fact_orders": "raw_orders",
    "fact_order_items": "raw_order_items",
    "fact_payments": "raw_payments",
    "fact_reviews": "raw_reviews",
    "dim_customers": "raw_customers",
    "dim_products": "raw_products",
}

# Task names of the daily run records, per silver table.
TASK_NAMES = {
    "fact_orders": "t_fact_orders",
    "fact_order_items": "t_fact_items",
    "fact_payments": "t_fact_payments",
    "fact_reviews": "t_fact_reviews",
    "dim_customers": "t_dim_customers",
    "dim_products": "t_dim_products",
}

CLOSED = "versions closed"

RUN_SCHEMA = ("run_id bigint, name string, state string, scheduled_time timestamp_ntz, "
              "completed_time timestamp_ntz, error_message string, rows_loaded bigint")


_CAUSE = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE")


def failure_text(e: Exception) -> str:
    """The parse failure behind a failed batch, or else the whole error text."""
    text = str(e)
    found = _CAUSE.search(text)
    if found:
        return found.group(1)
    return text.strip() or type(e).__name__


@dataclass
class RunRecord:
    table: str
    state: str
    rows_loaded: int | None
    error_message: str | None
    scheduled_time: dt.datetime
    completed_time: dt.datetime | None
    versions_closed: int = 0


def fact_transform(wh: Warehouse, table: str,
                   translation: DataFrame | None = None) -> Callable[[DataFrame], DataFrame]:
    """The silver transform of one fact table (or the product dimension)."""
    if table == "dim_products":
        return lambda raw: silver.dim_products(
            raw, translation if translation is not None else wh.read_raw("raw_category_translation"))
    return {
        "fact_orders": silver.fact_orders,
        "fact_order_items": silver.fact_order_items,
        "fact_payments": silver.fact_payments,
        "fact_reviews": silver.fact_reviews,
    }[table]


def of_loads(column: str, loads: list[dt.datetime | None]) -> Column:
    """True for rows of the given loads; None stands for rows without a load time."""
    times = ", ".join(f"TIMESTAMP_NTZ'{t}'" for t in loads if t is not None)
    # One parsed expression: a first run may list a thousand loads.
    found = F.expr(f"{column} IN ({times})") if times else F.lit(False)
    return found | F.col(column).isNull() if None in loads else found


def rebuild_customers(wh: Warehouse, batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """The whole history of every customer that a stream batch of raw customers touches, from all raw rows.

    A customer is touched by a row in the batch, or by losing a version that
    one of the batch's loads had opened in the history ``before``.  Without a
    history all customers are built.  Returns all versions with the values of
    the version before each; a customer without any rows left has one row of NULLs.

    Versions that a backfill left count as rows of their loads, unless the raw table holds those loads.
    """
    raw = wh.read_raw("raw_customers")
    backfilled = wh.backfilled_customers()

    def cleaned(only: DataFrame | None = None) -> DataFrame:
        """Cleaned rows of all customers, or of those in ``only``, who are picked before anything is grouped."""
        def of(rows: DataFrame) -> DataFrame:
            return rows if only is None else rows.join(only, nullify(rows["customer_id"]).eqNullSafe(only["_id"]), "left_semi")

        clean = silver.clean_customers(of(raw), for_history=True)
        if backfilled is None:
            return clean
        held = raw.select(F.col("_load_ts").alias("load_ts")).distinct()
        return clean.unionByName(of(backfilled).withColumnRenamed("dw_start_ts", "load_ts").select(*clean.columns)
                                 .join(held, "load_ts", "left_anti").select(*clean.columns))

    def history(rows: DataFrame) -> DataFrame:
        return location_versions(rows, "customer_id", silver.CUSTOMER_TRACKED, "load_ts", silver.CUSTOMER_CARRIED)

    if before is None:
        return history(cleaned()).checkpoint()
    loads = [r[0] for r in batch.select("_load_ts").distinct().collect()]
    touched = (batch.select(nullify(F.col("customer_id")).alias("_id"))
               .union(before.filter(of_loads("dw_start_ts", loads)).select("customer_id")).distinct().checkpoint())
    rebuilt = history(cleaned(touched))
    return touched.join(rebuilt, touched["_id"].eqNullSafe(rebuilt["customer_id"]), "left").withColumn(
        "customer_id", F.col("_id")).drop("_id").checkpoint()


def update_customers(wh: Warehouse, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """Rebuild and store the histories a stream batch touches; returns them and the whole history before (None at first).

    Loads count by their time, not by when they arrive: late, repeated and
    corrected loads give the same history as a full rebuild.
    """
    before = None if wh.last_customer_batch() is None else wh.read_dim_customers(below=batch_id)
    rebuilt = rebuild_customers(wh, batch, before)
    problems = history_integrity(rebuilt.filter("dw_start_ts is not null")).limit(1).collect()
    if problems:
        raise ValueError(f"customer history is broken: {problems[0]['problem']} of customer {problems[0]['customer_id']}")
    wh.write_customer_histories(batch_id, rebuilt)
    return rebuilt, before


def load_customer_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> tuple[int, int]:
    """Bring the customers that a stream batch touches up to date; returns the versions opened and closed."""
    rebuilt, before = update_customers(wh, batch, batch_id)
    versions = rebuilt.filter("dw_start_ts is not null").select("customer_id", "dw_start_ts", "dw_end_ts")
    if before is None:
        return versions.count(), versions.filter("dw_end_ts is not null").count()
    old = before.select(F.col("customer_id").alias("_id"), F.col("dw_start_ts").alias("_start"), F.col("dw_end_ts").alias("_end"))
    both = versions.join(old, versions["customer_id"].eqNullSafe(old["_id"]) & (versions["dw_start_ts"] == old["_start"]), "left")
    counts = both.agg(F.count_if(F.col("_start").isNull()).alias("opened"),
                      F.count_if(F.col("dw_end_ts").isNotNull() & ~F.col("dw_end_ts").eqNullSafe(F.col("_end"))).alias("closed"))
    return tuple(counts.first())


def _take_over(wh: Warehouse, table: str, loads: list[dt.datetime | None], batch_id: int) -> None:
    """Remove the loads that partition ``batch_id`` now holds from all others but the backfill."""
    stored = wh.read_silver_batches(table).filter(~F.col("batch_id").isin(batch_id, BACKFILL_BATCH))
    theirs = of_loads("dw_load_ts", loads)
    for (part,) in stored.filter(theirs).select("batch_id").distinct().collect():
        kept = stored.filter((F.col("batch_id") == part) & ~F.coalesce(theirs, F.lit(False))).drop("batch_id")
        wh.write_silver(table, kept.checkpoint(), part)


def _store_loads(wh: Warehouse, table: str, loads: list[dt.datetime | None], batch_id: int) -> int:
    """Build whole loads from their raw rows into partition ``batch_id``; returns the rows written."""
    raw = wh.read_raw(SOURCES[table]).filter(of_loads("_load_ts", loads))
    written = wh.write_silver(table, fact_transform(wh, table)(without_quarantined(wh, SOURCES[table], raw)), batch_id)
    _take_over(wh, table, loads, batch_id)
    return written


def load_fact_batch(wh: Warehouse, table: str, batch: DataFrame, batch_id: int) -> tuple[int, list[str]]:
    """Rebuild the loads of one stream batch; returns the rows written and why loads were set aside.

    A load that is set aside keeps what an earlier batch stored of it.
    """
    loads = [r[0] for r in batch.select("_load_ts").distinct().collect()]
    if not loads:
        return 0, []
    failures = (holding_rows(wh, SOURCES[table]).filter(of_loads("_load_ts", loads)).groupBy("_load_ts").agg(F.min("failure").alias("failure")).orderBy("_load_ts").collect())
    bad = {r["_load_ts"] for r in failures}
    good = [t for t in loads if t not in bad]
    written = _store_loads(wh, table, good, batch_id)
    return written, [f"load {r['_load_ts']}: {r['failure']}" for r in failures]


def _handler(wh: Warehouse, table: str, counts: dict[str, int], failures: dict[str, list[str]]):
    if table == "dim_customers":
        def handle(batch: DataFrame, batch_id: int) -> None:
            opened, closed = load_customer_batch(wh, batch, batch_id)
            counts[table] = counts.get(table, 0) + opened
            counts[CLOSED] = counts.get(CLOSED, 0) + closed
        return handle

    def handle(batch: DataFrame, batch_id: int) -> None:
        written, failed = load_fact_batch(wh, table, batch, batch_id)
        counts[table] = counts.get(table, 0) + written
        failures.setdefault(table, []).extend(failed)
    return handle


def start_table_stream(wh: Warehouse, table: str, counts: dict[str, int], failures: dict[str, list[str]]):
    """Start the availableNow stream that brings one silver table up to date."""
    return start_new_rows(wh.stream_raw(SOURCES[table]), wh.checkpoint(table), _handler(wh, table, counts, failures))


def refresh_silver(wh: Warehouse, tables=tuple(SOURCES), now: dt.datetime | None = None) -> list[RunRecord]:
    """Bring the silver tables up to date; one run record per table.

    The tables are independent, so their streams run side by side; a table
    whose batch fails is recorded as FAILED and the others still complete.  So
    is a table that set loads aside, with the number of rows of its other loads.
    """
    scheduled = now or wh.now()
    counts: dict[str, int] = {}
    failures: dict[str, list[str]] = {}
    started = {}
    records = []
    for table in tables:
        try:
            started[table] = start_table_stream(wh, table, counts, failures)
        except Exception as e:  # a query that cannot start is a failed run of its table
            records.append(RunRecord(table, "FAILED", None, failure_text(e), scheduled, wh.now()))
    for table, query in started.items():
        try:
            query.awaitTermination()
            failed = "; ".join(failures.get(table, []))
            closed = counts.get(CLOSED, 0) if table == "dim_customers" else 0
            records.append(RunRecord(table, "FAILED" if failed else "SUCCEEDED", counts.get(table, 0), failed or None,
                                     scheduled, wh.now(), closed))
        except Exception as e:
            records.append(RunRecord(table, "FAILED", None, failure_text(e), scheduled, wh.now()))
    _log_runs(wh, records)
    order = {t: i for i, t in enumerate(tables)}
    return sorted(records, key=lambda r: order[r.table])


def _log_runs(wh: Warehouse, records: list[RunRecord]) -> None:
    """Append the run records to the warehouse's task-run log."""
    base = int(wh.now().timestamp() * 1000) * 10
    rows = [(base + i, TASK_NAMES[r.table], r.state, r.scheduled_time, r.completed_time,
             r.error_message, r.rows_loaded) for i, r in enumerate(records)]
    wh.append_log("task_runs", wh.spark.createDataFrame(rows, RUN_SCHEMA))


RELEASE_SCHEMA = "name string, held_loads bigint, quarantined_rows bigint, rows_added bigint, total_rows bigint"


def release_held_loads(wh: Warehouse) -> DataFrame:
    """Quarantine the raw rows that hold loads back and take the other rows of these loads into silver.

    One row per silver table.  Doing this again changes nothing; a release that
    was stopped is completed by the next one.
    """
    counts = []
    for table, source in SOURCES.items():
        before = wh.read_silver(table).count()
        held, rows, loads = quarantine(wh, source)
        if loads:
            lowest = wh.read_silver_batches(table).agg(F.min("batch_id")).first()[0]
            _store_loads(wh, table, loads, min(lowest or 0, BACKFILL_BATCH) - 1)
            note_release(wh, source)
        total = wh.read_silver(table).count() if loads else before
        counts.append((table, held, rows, total - before, total))
    return wh.spark.createDataFrame(counts, RELEASE_SCHEMA)


def backfill_silver(wh: Warehouse, raw: dict[str, DataFrame], tables=tuple(SOURCES)) -> dict[str, int]:
    """Build silver tables from a snapshot of raw tables in one batch each.

    For a first load from existing raw data: no stream start-up, no copy of
    the raw tables.  Returns the rows written (versions opened for customers).
    """
    out = {}
    for table in tables:
        rows = raw[SOURCES[table]]
        if table == "dim_customers":
            histories = silver.dim_customers(silver.clean_customers(rows))
            out[table] = wh.write_silver(CUSTOMER_HISTORIES, histories, BACKFILL_BATCH)
        else:
            transform = fact_transform(wh, table, raw.get("raw_category_translation"))
            out[table] = wh.write_silver(table, transform(rows), BACKFILL_BATCH)
    return out


def run_log(wh: Warehouse) -> DataFrame:
    """Every run record the warehouse has logged, in the task-run layout (run_id, name, state,
    scheduled_time, completed_time, error_message, rows_loaded)."""
    return read_table(wh.spark, wh.state("task_runs"), _parse_datatype_string(RUN_SCHEMA))


# The declared key of each silver table that has one in a single column and may repeat it.
LEDGER_KEYS = {"fact_orders": "order_id", "fact_reviews": "review_id", "dim_products": "product_id"}


def load_ledger(wh: Warehouse) -> DataFrame:
    """Every raw load per silver table: whether it went in, its raw rows, the silver rows it brought and the keys it repeated.

    A load is HELD while a value in it does not parse.  ``repeated_keys``
    counts rows beyond one per key value that no earlier load had brought.
    Everything is counted from the stored tables, so a load that was stored
    again counts as if it had been stored once.
    """
    zero = F.lit(0).cast("long")

    def entries(name: str) -> DataFrame:
        raw = wh.read_raw(SOURCES[name])
        loads = raw.groupBy(F.col("_load_ts").alias("load_ts")).agg(F.count(F.lit(1)).alias("raw_rows")).select(
            "*", F.lit(False).alias("held"), zero.alias("added"), zero.alias("firsts"))
        if SOURCES[name] in CAST_CHECKS:
            held = holding_rows(wh, SOURCES[name]).select(F.col("_load_ts").alias("load_ts")).distinct()
            loads = loads.union(held.select("load_ts", zero, F.lit(True), zero, zero))
        silver_rows = wh.read_silver(name).withColumn("load_ts", F.col("dw_start_ts" if name == "dim_customers" else "dw_load_ts"))
        parts = loads.union(silver_rows.groupBy("load_ts").agg(F.count(F.lit(1)).alias("n")).select(
            "load_ts", zero, F.lit(False), "n", zero))
        if name in LEDGER_KEYS:
            first = silver_rows.groupBy(LEDGER_KEYS[name]).agg(F.min("load_ts").alias("load_ts"))
            parts = parts.union(first.groupBy("load_ts").agg(F.count(F.lit(1)).alias("n")).select(
                "load_ts", zero, F.lit(False), zero, "n"))
        repeated = F.sum("added") - F.sum("firsts") if name in LEDGER_KEYS else zero
        return parts.groupBy("load_ts").agg(
            F.when(F.max("held"), "HELD").otherwise("CONSUMED").alias("state"), F.sum("raw_rows").alias("raw_rows"),
            F.sum("added").alias("rows_added"), repeated.alias("repeated_keys")).select(F.lit(name).alias("name"), "*")

    return reduce(DataFrame.unionByName, (entries(name) for name in SOURCES))


def run_records_frame(wh: Warehouse, records: list[RunRecord]) -> DataFrame:
    """Run records as the refresh report: name, state, rows_loaded, error_message."""
    rows = [(r.table, r.state, r.rows_loaded, r.error_message) for r in records]
    return wh.spark.createDataFrame(rows, "name string, state string, rows_loaded bigint, error_message string")


def read_silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read_silver(t) for t in SOURCES}


def replay_load(wh: Warehouse, load_ts: dt.datetime,
                tables=("fact_orders", "fact_order_items", "fact_payments", "fact_reviews")) -> dict[str, int]:
    """Rebuild one load batch of the fact tables from its raw rows, replacing what it left.

    The load's raw rows are transformed again.  The stream partition that
    holds the load keeps its other loads' rows and gets the rebuilt rows in
    place of the old ones; the new partition content is checkpointed before
    it is written back, so the partition is never read while it is replaced.
    Other partitions are not touched.  A load no partition holds yet goes to
    a new partition.  Returns the rows written per table.
    """
    at = ntz_literal(load_ts)
    out = {}
    for table in tables:
        raw = wh.read_raw(SOURCES[table]).filter(F.col("_load_ts") == at)
        if holding_rows(wh, SOURCES[table]).filter(F.col("_load_ts") == at).isEmpty():  # else the load fails as a whole
            raw = without_quarantined(wh, SOURCES[table], raw)
        rebuilt = fact_transform(wh, table)(raw)
        stored = wh.read_silver_batches(table)
        holders = sorted(r[0] for r in stored.filter(F.col("dw_load_ts") == at).select("batch_id").distinct().collect())
        if not holders:
            lowest = stored.agg(F.min("batch_id")).first()[0]
            out[table] = wh.write_silver(table, rebuilt, min(lowest or 0, BACKFILL_BATCH) - 1)
            continue
        for i, part in enumerate(holders):
            kept = stored.filter((F.col("batch_id") == part) & ~(F.col("dw_load_ts") == at)).drop("batch_id")
            content = kept.unionByName(rebuilt) if i == 0 else kept
            out[table] = wh.write_silver(table, content.checkpoint(), part)
    return out


def replay_customer_loads(wh: Warehouse, corrected: DataFrame, ingest_batch: str) -> DataFrame:
    """Put corrected loads in place of what ``raw_customers`` has with their load times, and list what that changes.

    The history is brought up to date first, so that the result shows only what
    the corrections change: one row per version added, removed or changed.
    """
    def refresh() -> None:
        (record,) = refresh_silver(wh, ("dim_customers",))
        if record.state != "SUCCEEDED":
            raise RuntimeError(f"customer history was not refreshed: {record.error_message}")

    refresh()
    last = wh.last_customer_batch()
    wh.replace_loads("raw_customers", corrected, ingest_batch)
    refresh()
    return history_changes(wh.read_dim_customers(below=0 if last is None else last + 1), wh.read_dim_customers())


def versions_with_previous(versions: DataFrame) -> DataFrame:
    """Versions as change events: 'new' for a first version, else 'move'."""
    return versions.select(
        "customer_id",
        F.col("dw_start_ts").alias("change_ts"),
        F.when(F.col("_has_previous"), "move").otherwise("new").alias("change_type"),
        "city", "state",
        F.col("previous_city"), F.col("previous_state"),
    )


