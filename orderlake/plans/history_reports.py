"""Reports over the customer location history and over repeated raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_money, ntz_literal, nullify, parse_ts, rounded_money
from orderlake.operators import keep_first
from orderlake.plans import gold


def current_customers(dim: DataFrame) -> DataFrame:
    """Each customer's current location and since when it holds."""
    return dim.filter(F.col("is_current")).select(
        "customer_id", "customer_unique_id", "zip_code_prefix", "city", "state",
        F.col("dw_start_ts").alias("since"))


def customer_location_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """Where each customer was recorded as living at ``at`` (absent if not yet known)."""
    t = ntz_literal(at)
    valid = (F.col("dw_start_ts") <= t) & (F.col("dw_end_ts").isNull() | (F.col("dw_end_ts") > t))
    return dim.filter(valid).select("customer_id", "zip_code_prefix", "city", "state",
                                    F.col("dw_start_ts").alias("valid_from"))


def customer_moves(dim: DataFrame) -> DataFrame:
    """Customers with two or more versions: how often and when they first and last moved."""
    w = Window.partitionBy("customer_id").orderBy("dw_start_ts")
    ranked = dim.select("customer_id", "state", "dw_start_ts", F.row_number().over(w).alias("rank"))
    agg = ranked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.when(F.col("rank") == 2, F.col("dw_start_ts"))).alias("first_move_ts"),
        F.max("dw_start_ts").alias("last_move_ts"),
        F.count_distinct("state").alias("states"),
    ).filter(F.col("versions") >= 2)
    return agg.select("customer_id", "versions", (F.col("versions") - 1).alias("moves"),
                      "first_move_ts", "last_move_ts", "states")


def history_integrity(dim: DataFrame) -> DataFrame:
    """Broken history invariants per customer; a correct history gives no rows."""
    w = Window.partitionBy("customer_id").orderBy("dw_start_ts", "dw_end_ts")
    nxt = dim.select("customer_id", "is_current", "dw_start_ts", "dw_end_ts",
                     F.lead("dw_start_ts").over(w).alias("next_start"),
                     F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"))
    agg = nxt.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current"),
        F.count_if(F.col("is_current") & F.col("dw_end_ts").isNotNull()).alias("current_has_end"),
        F.count_if(~F.col("is_current") & F.col("dw_end_ts").isNull()).alias("closed_without_end"),
        F.count_if(F.col("has_next") & ~F.col("dw_end_ts").eqNullSafe(F.col("next_start"))).alias("gap"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("current") != 1, F.lit("current_count")),
        F.when(F.col("current_has_end") > 0, F.lit("current_has_end")),
        F.when(F.col("closed_without_end") > 0, F.lit("closed_without_end")),
        F.when(F.col("gap") > 0, F.lit("gap_or_overlap")),
    ))
    return agg.select("customer_id", F.explode(problems).alias("problem"), "versions")


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Versions that differ between two customer histories: added, removed or changed in any column.

    A version is known by its customer (NULL is one) and its start.
    """
    def side(dim: DataFrame, name: str) -> DataFrame:
        others = [c for c in dim.columns if c not in ("customer_id", "dw_start_ts")]
        return dim.select(F.struct("customer_id", "dw_start_ts").alias(f"{name}_key"), F.struct(*others).alias(name))

    both = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    change = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.withColumn("change", change).filter("change is not null").withColumn(
        "key", F.coalesce("old_key", "new_key")).select(
        "key.customer_id", "key.dw_start_ts", "change",
        F.col("old.city").alias("old_city"), F.col("old.state").alias("old_state"), F.col("old.dw_end_ts").alias("old_end_ts"),
        F.col("new.city").alias("new_city"), F.col("new.state").alias("new_state"), F.col("new.dw_end_ts").alias("new_end_ts"))


def category_translation_gaps(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Raw categories with no exactly equal translation row, with product rows and products."""
    p = raw_products.select("product_id", nullify(F.col("product_category_name")).alias("product_category_name"))
    p = p.filter(F.col("product_category_name").isNotNull())
    t = raw_translation.select(nullify(F.col("product_category_name")).alias("product_category_name"))
    gaps = p.join(t, "product_category_name", "left_anti")
    return gaps.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("product_rows"), F.count_distinct("product_id").alias("products"))


def order_status_changes(fact_orders: DataFrame) -> DataFrame:
    """Orders loaded at two or more times, with their first and latest status."""
    per_load = fact_orders.groupBy("order_id", "dw_load_ts").agg(F.min("order_status").alias("status"))
    agg = per_load.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(F.struct("dw_load_ts", "status")).alias("first"),
        F.max(F.struct("dw_load_ts", "status")).alias("last"),
    ).filter(F.col("loads") >= 2)
    return agg.select(
        "order_id", "loads", F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"), F.col("first.dw_load_ts").alias("first_load_ts"),
        F.col("last.dw_load_ts").alias("last_load_ts"),
        (~F.col("first.status").eqNullSafe(F.col("last.status"))).alias("changed"))


def raw_seller_duplicates(raw_sellers: DataFrame) -> DataFrame:
    """Seller ids sent more than once, as stored, with their distinct cities and states."""
    agg = raw_sellers.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("seller_city").alias("cities"),
        F.count_distinct("seller_state").alias("states"),
        F.max("_load_ts").alias("latest_load_ts"),
    )
    return agg.filter(F.col("row_count") > 1)


def latest_raw_products(raw_products: DataFrame) -> DataFrame:
    """One raw product row per id: the newest load, then the smallest row in table order."""
    cols = [c for c in raw_products.columns if c not in ("product_id", "_load_ts")]
    return keep_first(raw_products, ["product_id"], cols, newest="_load_ts")


def late_arrivals_by_load_day(raw_orders: DataFrame) -> DataFrame:
    """Per load day: raw order rows, rows for purchases older than the previous day, largest lag."""
    purchase = parse_ts(nullify(F.col("order_purchase_timestamp")), "order_purchase_timestamp").cast("date")
    r = raw_orders.select(F.col("_load_ts").cast("date").alias("load_date"), purchase.alias("purchase_date"))
    lag = F.datediff(F.col("load_date"), F.col("purchase_date"))
    return r.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def orphan_order_lines(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Order ids of lines with no loaded order (NULL included), with lines, first load and amount."""
    known = fact_orders.select("order_id").distinct()
    orphans = fact_order_items.join(known, "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("dw_load_ts").alias("first_load_ts"),
        rounded_money(F.sum(exact_money(F.col("total_value")))).alias("amount"),
    )


def segment_migration(orders: DataFrame, items: DataFrame, customers: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How many customers move from one segment to another between the starts of two months.

    The customer report is rebuilt as it stood at each month's start from
    ``first`` to ``last``, from what had loaded before.  Each pair of an order
    row and a line, and each customer (``customers`` holds cleaned rows), counts
    from the first snapshot after its load on, so one pass over the tables
    gives running totals per customer instead of one report run a month.
    A customer's first snapshot has no segment to come from.
    """
    def snapshot(load_ts: Column) -> Column:
        return F.greatest(F.add_months(F.trunc(load_ts.cast("date"), "month"), 1), F.lit(first))

    lines = items.groupBy("order_id", snapshot(F.col("dw_load_ts")).alias("line_month")).agg(
        F.sum(exact_money(F.col("total_value"))).alias("total"))
    bought = orders.groupBy("customer_id", "order_id", snapshot(F.col("dw_load_ts")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("times"), F.max("purchase_ts").alias("last_ts"))
    pairs = bought.join(lines, "order_id").groupBy(
        "customer_id", "order_id", F.greatest("order_month", "line_month").alias("month")).agg(
        F.sum(F.col("total") * F.col("times")).alias("total"), F.max("last_ts").alias("last_ts"))
    new_order = F.row_number().over(Window.partitionBy("customer_id", "order_id").orderBy("month")) == 1
    steps = pairs.withColumn("new_order", new_order).groupBy("customer_id", "month").agg(
        F.count_if("new_order").alias("orders"), F.sum("total").alias("total"), F.max("last_ts").alias("last_ts"))
    known = customers.groupBy("customer_id").agg(snapshot(F.min("load_ts")).alias("known_from"))

    by_month = Window.partitionBy("customer_id").orderBy("month")
    until = F.lead("month", 1).over(by_month)
    totals = steps.join(known, "customer_id").select(
        "customer_id", F.greatest("month", "known_from").alias("start"),
        F.least(F.coalesce(F.add_months(until, -1), F.lit(last)), F.lit(last)).alias("stop"),
        F.sum("orders").over(by_month).alias("frequency"),
        rounded_money(F.sum("total").over(by_month)).alias("monetary"),
        F.max("last_ts").over(by_month).cast("date").alias("last_day"))
    months = F.explode(F.sequence("start", "stop", F.expr("INTERVAL 1 MONTH")))
    report = totals.filter("start <= stop").select("*", months.alias("month")).withColumn(
        "recency_days", F.datediff("month", "last_day"))
    moves = gold.customer_segments(report).select(
        "month", F.lag("segment").over(by_month).alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
