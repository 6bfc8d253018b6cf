"""Stored reports: rebuilt whole, or brought up to date where silver changed.

``refresh_changed_reports`` reads the silver tables as a stream of new files.
Their keys say which days, products, customers, payment types and sellers the
new rows reach, also through an order's other rows; only those report rows are
computed again, from all their silver rows, and put in place of the stored ones.
The result therefore equals a full rebuild, whatever arrived late, again or
corrected, and a batch that is repeated after a failure finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from orderlake.functions import ntz_literal
from orderlake.functions.text import id_text, packed_id
from orderlake.plans import gold
from orderlake.plans.audit import row_counts
from orderlake.sources.storage import overwrite_partitions, read_table
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.incremental import process_new_rows
from orderlake.streaming.silver_refresh import read_silver_tables

SEGMENTS = "rpt_customer_segments"

# Per report: its key columns, of which the first one finds the rows to renew, and its amount.
KEYS = {
    "rpt_daily_revenue": (("order_date",), "gross_revenue"),
    "rpt_product_performance": (("product_id", "category_name_en"), "total_revenue"),
    SEGMENTS: (("customer_id", "city", "state"), "monetary"),
    "rpt_payment_analysis": (("payment_type",), "total_value"),
    "rpt_seller_performance": (("seller_id", "seller_city", "seller_state"), "total_revenue"),
}

CHANGES = ("report string, key1 string, key2 string, key3 string, change string, old_amount double, "
           "new_amount double, batch_id bigint")


# What the reports read of the tables that they join by order id.
BY_ORDER = {
    "fact_orders": ("order_id", "customer_id", "order_status", "purchase_ts", "is_late"),
    "fact_order_items": ("order_id", "product_id", "seller_id", "price", "total_value"),
    "fact_reviews": ("order_id", "review_id", "review_score"),
}


IDS = ("order_id", "customer_id", "product_id", "seller_id")


def _with_ids(rows: DataFrame, form: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with every id column in another form."""
    return rows.withColumns({name: form(F.col(name)) for name in IDS if name in rows.columns})


@contextmanager
def held_by_order(silver: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The silver tables for several reports: orders, lines and reviews are dealt out by order id once and kept meanwhile.

    Rows without an order id join nothing and are left out.  Reviews are only
    counted, so a mark stands for their ids.  All other ids are packed.
    """
    silver, held = {name: _with_ids(rows, packed_id) for name, rows in silver.items()}, {}
    for name, columns in BY_ORDER.items():
        rows = silver[name].filter(F.col("order_id").isNotNull()).select(*columns)
        if name == "fact_reviews":
            rows = rows.withColumn("review_id", F.when(F.col("review_id").isNotNull(), F.lit("")))
        # With a fixed number of partitions the tables match each other and are joined where they lie.
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        held[name] = rows.repartition(parts, "order_id").persist()
    try:
        yield silver | held
    finally:
        for rows in held.values():
            rows.unpersist()


def report_frames(silver: dict[str, DataFrame], sellers: DataFrame, as_of: dt.date,
                  touched: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The five reports over :func:`held_by_order` tables and raw sellers; with ``touched``, only the rows of these keys per report."""
    orders, items, reviews, payments = (silver[t] for t in ("fact_orders", "fact_order_items", "fact_reviews", "fact_payments"))
    only, bought = touched or {}, orders
    if touched is not None:
        bought = _on_days(orders, touched["rpt_daily_revenue"])
        payments = _having(payments, "payment_type", F.broadcast(touched["rpt_payment_analysis"]))  # a handful of types
    segments = gold.customer_segments(gold.customer_rfm(orders, items, silver["dim_customers"], as_of, only.get(SEGMENTS)))
    reports = {
        "rpt_daily_revenue": gold.daily_revenue(bought, items),
        "rpt_product_performance": gold.product_performance(
            silver["dim_products"], items, orders, reviews, only.get("rpt_product_performance")),
        # The date a row was computed for: without new orders, later dates only raise the recency.
        SEGMENTS: segments.withColumn("_as_of", F.lit(as_of)),
        "rpt_payment_analysis": gold.payment_analysis(payments),
        "rpt_seller_performance": gold.seller_performance(
            items, orders, _with_ids(sellers, packed_id), reviews, only.get("rpt_seller_performance")),
    }
    return {name: _with_ids(rows, id_text) for name, rows in reports.items()}


def refresh_gold(wh: Warehouse, as_of: dt.date | None = None, sellers: DataFrame | None = None) -> DataFrame:
    """Replace the five stored reports, computed as of today unless told otherwise, and return their row counts."""
    sellers = sellers if sellers is not None else wh.read_raw("raw_sellers")
    with held_by_order(read_silver_tables(wh)) as silver:
        frames = report_frames(silver, sellers, as_of or wh.now().date())
        stored = {name: wh.write_report(name, df) for name, df in frames.items()}
    return row_counts(stored).select("table_name", "row_count")


def _having(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the one-column ``keys``; NULL is a value."""
    return rows.join(keys.toDF("_key"), F.col(column).eqNullSafe(F.col("_key")), "left_semi")


def _of_orders(rows: DataFrame, some: DataFrame) -> DataFrame:
    """Rows whose order id is among those of ``some``."""
    return rows.join(some.select("order_id").distinct(), "order_id", "left_semi")


def touched_keys(changed: DataFrame, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per report, the values of its first key column that changed silver rows reach."""
    def of(column: str, *tables: str) -> DataFrame:
        return changed.filter(F.col("table_name").isin(*tables)).select(column)

    # A line counts in its order's day and customer; an order and its reviews count in its lines' products and sellers.
    orders = _of_orders(silver["fact_orders"], of("order_id", "fact_order_items")).select(
        "purchase_ts", "customer_id").checkpoint()
    lines = _of_orders(silver["fact_order_items"], of("order_id", "fact_orders", "fact_reviews")).select(
        "product_id", "seller_id").distinct().checkpoint()
    day = F.col("purchase_ts").cast("date").cast("timestamp_ntz")
    found = {
        "rpt_daily_revenue": of("purchase_ts", "fact_orders").union(orders.select("purchase_ts")).select(day),
        "rpt_product_performance": of("product_id", "fact_order_items", "dim_products").union(lines.select("product_id")),
        SEGMENTS: of("customer_id", "fact_orders", "dim_customers").union(orders.select("customer_id")),
        "rpt_payment_analysis": of("payment_type", "fact_payments"),
        "rpt_seller_performance": of("seller_id", "fact_order_items", "raw_sellers").union(lines.select("seller_id")),
    }
    return {report: keys.toDF("_key").distinct().checkpoint() for report, keys in found.items()}


def _on_days(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Orders bought on the given days; the range of days is pushed down to the scan."""
    first, last = days.agg(F.min("_key"), F.max("_key")).first()
    bought = F.col("purchase_ts")
    near = bought.isNull()
    if first is not None:
        near = near | bought.between(ntz_literal(first), ntz_literal(last + dt.timedelta(days=1)))
    with_day = orders.filter(near).withColumn("_day", bought.cast("date").cast("timestamp_ntz"))
    return _having(with_day, "_day", F.broadcast(days)).drop("_day")  # a calendar's days are few


def age_segments(wh: Warehouse, as_of: dt.date) -> None:
    """Bring the stored customer segments to another date: without new orders only the recency moves."""
    stored = wh.read_report(SEGMENTS, storage_columns=True)
    if stored.filter(F.col("_as_of") != F.lit(as_of)).isEmpty():
        return
    days = F.datediff(F.lit(as_of), F.col("_as_of"))
    aged = stored.drop("segment").withColumn("recency_days", F.col("recency_days") + days).withColumn("_as_of", F.lit(as_of))
    wh.write_report(SEGMENTS, gold.customer_segments(aged).select(*stored.columns))


def report_differences(report: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per report row that was added, removed or changed, with its amount before and after."""
    keys, amount = KEYS[report]

    def packed(rows: DataFrame, side: str) -> DataFrame:
        columns = [c for c in rows.columns if not c.startswith("_")]
        return rows.select(F.struct(*columns).alias(side))

    same_key = reduce(lambda a, b: a & b, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))
    both = packed(old, "old").join(packed(new, "new"), same_key, "full")

    def key(i: int):
        if i >= len(keys):
            return F.lit(None).cast("string")
        value = F.when(F.col("new").isNull(), F.col(f"old.{keys[i]}")).otherwise(F.col(f"new.{keys[i]}"))
        return (value.cast("date") if keys[i] == "order_date" else value).cast("string")

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(report).alias("report"), *(key(i).alias(f"key{i + 1}") for i in range(3)), change.alias("change"),
        F.col(f"old.{amount}").alias("old_amount"), F.col(f"new.{amount}").alias("new_amount"))


def _renew(wh: Warehouse, silver: dict[str, DataFrame], changed: DataFrame, as_of: dt.date, batch_id: int) -> None:
    sellers = wh.read_raw("raw_sellers")
    touched = touched_keys(_with_ids(changed, packed_id), silver)
    for report, renewed in report_frames(silver, sellers, as_of, touched).items():
        key = KEYS[report][0][0]
        shown = id_text(F.col("_key")) if key in IDS else F.col("_key")
        keys = touched[report].select(shown.alias("_key"), F.lit(True).alias("_touched"))
        stored = wh.read_report(report, storage_columns=True)
        columns = stored.columns
        stored = stored.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left").persist()
        new = renewed.checkpoint()
        differences = report_differences(report, stored.filter("_touched").select(*columns), new).checkpoint()
        if not differences.isEmpty():
            # Logged first: a repeated batch finds no difference in a report it has stored, and leaves the log alone.
            overwrite_partitions(differences.withColumn("batch_id", F.lit(batch_id).cast("long")),
                                 wh.path("gold", "report_changes"), ("batch_id", "report"))
            wh.write_report(report, stored.filter("_touched is null").select(*columns).unionByName(new))
        stored.unpersist()


def refresh_changed_reports(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Renew the report rows that silver rows stored since the last run reach; returns every row that differs.

    The first run builds the reports whole and lists nothing.  A later ``as_of``
    also ages the recency of all customers, which is not listed.
    """
    handled = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        handled.append(batch_id)
        if all(wh.has_report(name) for name in KEYS):
            with held_by_order(read_silver_tables(wh)) as silver:
                _renew(wh, silver, batch.distinct().checkpoint(), as_of, batch_id)
        else:
            refresh_gold(wh, as_of)

    if wh.has_report(SEGMENTS):
        age_segments(wh, as_of)
    process_new_rows(wh.stream_changed_keys(), wh.checkpoint("reports"), handle)
    changes = read_table(wh.spark, wh.path("gold", "report_changes"), _parse_datatype_string(CHANGES))
    return changes.filter(F.col("batch_id").isin(handled)).select(
        "report", "key1", "key2", "key3", "change", "old_amount", "new_amount")
