"""Continuous jobs over raw tables read as streams.

Totals per hour, day or load are stored per batch: a batch computes those that
its loads touch anew from the raw table, so a load stored again counts once.
First-arrival logic (alerts, dedup, change feeds) runs per batch with
``foreachBatch``: the batch is reduced to one row per key with a partial
aggregate, keys emitted by earlier batches are removed with an anti-join,
and the rest is written under the batch id, so a replayed batch replaces
its own output and nothing is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from orderlake.functions import exact_money, nullify, parse_ts, rounded_money, strip_spaces, truncate_hour
from orderlake.operators import keep_first
from orderlake.plans import gold, silver
from orderlake.sources.storage import overwrite_partitions, read_table
from orderlake.sources.warehouse import Warehouse, latest_of_key
from orderlake.streaming.incremental import process_new_rows
from orderlake.streaming.silver_refresh import of_loads, update_customers, versions_with_previous


def hourly_purchases(wh: Warehouse) -> DataFrame:
    """Orders and raw rows per purchase hour, late rows counted under their own hour.

    A batch finds the hours its loads touch, or touched before they were stored
    again, and counts these anew from the raw table; the latest count of an hour holds.
    """
    path = wh.path("gold", "hourly_purchases")
    schema = _ddl("window_start timestamp_ntz, orders bigint, raw_rows bigint, loads array<timestamp_ntz>, batch_id bigint")

    def typed(raw: DataFrame) -> DataFrame:
        purchase = parse_ts(nullify(F.col("order_purchase_timestamp")), "order_purchase_timestamp")
        return raw.select(nullify(F.col("order_id")).alias("order_id"), truncate_hour(purchase).alias("window_start"),
                          F.col("_load_ts").alias("load_ts")).filter(F.col("window_start").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = typed(wh.read_raw("raw_orders"))
        hours = typed(batch).select("window_start")
        if batch_id:
            counted = read_table(wh.spark, path, schema).filter(F.col("batch_id") < batch_id)
            again = counted.select("window_start", F.explode("loads").alias("load_ts")).join(
                batch.select(F.col("_load_ts").alias("load_ts")).distinct(), "load_ts", "left_semi")
            hours = hours.union(again.select("window_start")).distinct().checkpoint()
            rows = rows.join(hours, "window_start", "left_semi")
        counts = rows.groupBy("window_start").agg(F.count_distinct("order_id").alias("orders"),
                                                  F.count(F.lit(1)).alias("raw_rows"), F.collect_set("load_ts").alias("loads"))
        # An hour without rows leaves a count of 0, in place of what it had before.
        counts = hours.distinct().join(counts, "window_start", "left").na.fill(0, ["orders", "raw_rows"])
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ("batch_id",))

    process_new_rows(wh.stream_raw("raw_orders"), wh.checkpoint("hourly_purchases"), handle)
    return latest_of_key(read_table(wh.spark, path, schema), "window_start").filter("raw_rows > 0").select(
        "window_start", "orders", "raw_rows")


def payment_totals(wh: Warehouse) -> DataFrame:
    """Running payment count and amount per load day and normalised payment type.

    Totals are stored per load and added up per day.  A batch computes the
    totals of its loads anew from the raw table, so a load that arrives in
    pieces, or is stored again, counts once.
    """
    path = wh.path("gold", "payment_totals")
    schema = _ddl("load_ts timestamp_ntz, payment_type string, payments bigint, amount decimal(38,6), batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        loads = batch.select(F.col("_load_ts").alias("load_ts")).distinct()
        arrived = [r[0] for r in loads.collect()]
        typed = silver.fact_payments(wh.read_raw("raw_payments").filter(of_loads("_load_ts", arrived))).select(
            F.col("dw_load_ts").alias("load_ts"), strip_spaces(F.lower("payment_type")).alias("payment_type"),
            exact_money(F.col("payment_value")).alias("amount"))
        totals = typed.groupBy("load_ts", "payment_type").agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
        # A load without payments leaves a row too, in place of what it had before.
        empty = loads.select("load_ts", F.lit(None).cast("string"), F.lit(0).cast("long"), F.lit(None).cast("decimal(38,6)"))
        overwrite_partitions(totals.union(empty).withColumn("batch_id", F.lit(batch_id).cast("long")), path, ("batch_id",))

    process_new_rows(wh.stream_raw("raw_payments"), wh.checkpoint("payment_totals"), handle)
    return (latest_of_key(read_table(wh.spark, path, schema), "load_ts").filter("payments > 0")
            .groupBy(F.col("load_ts").cast("date").alias("load_date"), "payment_type")
            .agg(F.sum("payments").alias("payments"), rounded_money(F.sum("amount")).alias("amount")))


def _first_arrivals(wh: Warehouse, source: str, name: str, reduce, key: str, schema: str) -> DataFrame:
    """Emit, per key, only the first arrival across all batches of a raw stream."""
    path = wh.path("gold", name)
    full = _ddl(schema + ", batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = reduce(batch).checkpoint()
        # Probe the emitted keys with this batch's keys (the small side, which
        # Spark can broadcast), so the growing output is scanned but never shuffled.
        emitted = (read_table(wh.spark, path, full).filter(F.col("batch_id") < batch_id).select(key)
                   .join(candidates.select(key), key, "left_semi"))
        fresh = candidates.join(emitted, key, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(fresh, path, ("batch_id",))

    process_new_rows(wh.stream_raw(source), wh.checkpoint(name), handle)
    return read_table(wh.spark, path, full).drop("batch_id")


def late_delivery_alerts(wh: Warehouse) -> DataFrame:
    """One alert per order, at the first load that shows it delivered late."""
    def reduce(raw: DataFrame) -> DataFrame:
        late = silver.fact_orders(raw).filter(F.col("is_late"))
        first = keep_first(late.select("order_id", "dw_load_ts", "delivery_delay_days"), ["order_id"],
                           ["dw_load_ts", "-delivery_delay_days"])
        return first.select("order_id", F.col("dw_load_ts").alias("alert_load_ts"),
                            F.col("delivery_delay_days").alias("delay_days"))
    return _first_arrivals(wh, "raw_orders", "late_delivery_alerts", reduce, "order_id",
                           "order_id string, alert_load_ts timestamp_ntz, delay_days double")


def review_first_arrivals(wh: Warehouse) -> DataFrame:
    """The first arrival of every review id; later copies are discarded."""
    def reduce(raw: DataFrame) -> DataFrame:
        typed = silver.typed_reviews(raw)
        first = keep_first(typed, ["review_id"], ["dw_load_ts", *silver.REVIEW_ORDER])
        return first.select("review_id", "order_id", "review_score", "has_comment", "review_creation_ts",
                            F.col("dw_load_ts").alias("first_load_ts"))
    return _first_arrivals(wh, "raw_reviews", "review_first_arrivals", reduce, "review_id",
                           "review_id string, order_id string, review_score bigint, has_comment boolean, "
                           "review_creation_ts timestamp_ntz, first_load_ts timestamp_ntz")


def customer_change_feed(wh: Warehouse) -> DataFrame:
    """Customer versions opened as batches stream in: new customers and moves.

    A batch publishes all changes of the customers it touches, in place of
    those published before, so that late and corrected loads count too.
    """
    path = wh.path("gold", "customer_changes")
    schema = _ddl("customer_id string, change_ts timestamp_ntz, change_type string, city string, state string, "
                  "previous_city string, previous_state string, batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        histories, _ = update_customers(wh, batch, batch_id)
        events = versions_with_previous(histories).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(events, path, ("batch_id",))

    process_new_rows(wh.stream_raw("raw_customers"), wh.checkpoint("customer_changes"), handle)
    published = latest_of_key(read_table(wh.spark, path, schema), "customer_id")
    return published.filter(F.col("change_ts").isNotNull()).drop("batch_id")


def revenue_restatements(wh: Warehouse) -> DataFrame:
    """Every version of each day's revenue, kept up to date as orders and lines arrive in any order.

    A batch finds the days its orders and lines touch and stores their versions
    anew in its own partition; the latest partition that holds a day counts.
    So a repeated batch, a late load and a load stored again leave each version once.
    """
    path = wh.path("gold", "revenue_versions")
    schema = _ddl("order_date date, load_ts timestamp_ntz, version bigint, total_orders bigint, gross_revenue double, "
                  "revenue_change double, batch_id bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = silver.fact_orders(wh.read_raw("raw_orders")).select("order_id", "order_status", "purchase_ts", "dw_load_ts")
        items = silver.fact_order_items(wh.read_raw("raw_order_items")).select("order_id", "total_value", "dw_load_ts")
        if batch_id:
            ids = batch.select(nullify(F.col("order_id")).alias("order_id")).distinct()
            loads = batch.select(F.col("_load_ts").alias("load_ts")).distinct()
            # Days that lose what a load had brought before it was stored again are touched as well.
            published = read_table(wh.spark, path, schema).filter(F.col("batch_id") < batch_id)
            days = (orders.join(ids, "order_id", "left_semi").select(F.col("purchase_ts").cast("date").alias("day"))
                    .union(published.join(loads, "load_ts", "left_semi").select("order_date")).distinct().checkpoint())
            orders = orders.join(days, orders["purchase_ts"].cast("date").eqNullSafe(days["day"]), "left_semi")
        versions = gold.revenue_versions(orders, items)
        if batch_id:  # a day without versions leaves an empty row, in place of what it had before
            versions = days.withColumnRenamed("day", "order_date").join(
                versions.withColumnRenamed("order_date", "_day"), F.col("order_date").eqNullSafe(F.col("_day")), "left").drop("_day")
        overwrite_partitions(versions.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ("batch_id",))

    arrived = wh.stream_raw("raw_orders").select("order_id", "_load_ts").union(
        wh.stream_raw("raw_order_items").select("order_id", "_load_ts"))
    process_new_rows(arrived, wh.checkpoint("revenue_versions"), handle)
    return latest_of_key(read_table(wh.spark, path, schema), "order_date").filter("version IS NOT NULL").drop("batch_id")


def _ddl(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)
