"""Gold reports over silver tables.

The reports keep the multiplicities of their joins on purpose: a line is
counted once per matching order row, and an order with two reviews counts its
lines twice where reviews are attached.  To keep that exact while avoiding
wide joins, each report first aggregates the many side per join key (lines
per order, reviews per order, sellers per location) and carries row counts
as multipliers, and it reduces to one row per seller, product or customer
before joining the seller rows, the product dimension or the current
location.  Joins then see one row per key, and skewed keys (a large seller,
a NULL id) are reduced map-side before any shuffle.

Money is summed as exact decimals and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_money, rounded_money, rounded_ratio, unscaled
from orderlake.functions.exact import MONEY_SCALE

DELIVERED = "delivered"


def _lines_per_order(items: DataFrame) -> DataFrame:
    """Per order id: line count, non-NULL total count and exact total."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("total_value").alias("n_totals"),
        F.sum(exact_money(F.col("total_value"))).alias("total"),
    )


def _reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Per order id: review rows, score sum, non-NULL scores and non-NULL ids."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.sum("review_score").alias("r_sum"),
        F.count("review_score").alias("r_scores"),
        F.count("review_id").alias("r_ids"),
    )


def _among(rows: DataFrame, key: str, only: DataFrame | None) -> DataFrame:
    """All rows, or those whose ``key`` is in the one-column ``only``."""
    return rows if only is None else rows.join(only.toDF(key), key, "left_semi")


def _money_mean(total: F.Column, count: F.Column) -> F.Column:
    return rounded_ratio(unscaled(total, MONEY_SCALE), MONEY_SCALE, count, 2)


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders by purchase day: orders, buyers, revenue, mean line value, late share.

    Every order row pairs with every line of its order id.  ``aov`` is the mean
    total per pair (per line, not per order) and ``late_delivery_pct`` the
    share of pairs on late orders.  Unsorted; see :func:`for_display`.
    """
    lines = _lines_per_order(items)
    o = orders.filter(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", "is_late",
        F.col("purchase_ts").cast("date").cast("timestamp_ntz").alias("order_date"),
    )
    j = o.join(lines, "order_id")
    agg = j.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total").alias("gross"),
        F.sum("n_totals").alias("n_totals"),
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.when(F.col("is_late"), F.col("n_lines")).otherwise(0)).alias("late_lines"),
    )
    return agg.select(
        "order_date", "total_orders", "unique_customers",
        rounded_money(F.col("gross")).alias("gross_revenue"),
        _money_mean(F.col("gross"), F.col("n_totals")).alias("aov"),
        rounded_ratio(F.col("late_lines") * 100, 0, F.col("n_lines"), 2).alias("late_delivery_pct"),
    )


def product_performance(products: DataFrame, items: DataFrame, orders: DataFrame,
                        reviews: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Delivered lines per product and English category, with review score and count.

    Lines join products, delivered orders and (left) every review of the
    order, so two reviews double a line.  Revenue is price without freight.
    ``only`` restricts the report to some product ids.
    """
    o = (orders.filter(F.col("order_status") == DELIVERED)
         .groupBy("order_id").agg(F.count(F.lit(1)).alias("o_rows")))
    r = _reviews_per_order(reviews)
    j = items.select("order_id", "product_id", "price").join(o, "order_id").join(r, "order_id", "left")
    per_line = F.col("o_rows") * F.coalesce(F.col("r_rows"), F.lit(1))
    per_order = j.groupBy("product_id", "order_id").agg(
        F.sum(per_line).alias("rows"),
        F.sum(exact_money(F.col("price")) * per_line).alias("price_sum"),
        F.sum(F.col("o_rows") * F.col("r_sum")).alias("score_sum"),
        F.sum(F.col("o_rows") * F.coalesce(F.col("r_scores"), F.lit(0))).alias("scores"),
        F.sum(F.col("o_rows") * F.coalesce(F.col("r_ids"), F.lit(0))).alias("ids"),
    )
    # One row per product before the dimension join: no product forms a wide join group.
    per_product = _among(per_order, "product_id", only).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("rows").alias("rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scores").alias("scores"),
        F.sum("ids").alias("ids"),
    )
    p = products.groupBy("product_id", "category_name_en").agg(F.count(F.lit(1)).alias("d_rows"))
    d = F.col("d_rows")
    agg = per_product.join(p, "product_id").select(
        "product_id", "category_name_en", "total_orders",
        (F.col("price_sum") * d).alias("revenue"),
        (F.col("rows") * d).alias("rows"),
        (F.col("score_sum") * d).alias("score_sum"),
        (F.col("scores") * d).alias("scores"),
        (F.col("ids") * d).alias("review_count"),
    )
    return agg.select(
        "product_id", "category_name_en", "total_orders",
        rounded_money(F.col("revenue")).alias("total_revenue"),
        _money_mean(F.col("revenue"), F.col("rows")).alias("avg_price"),
        rounded_ratio(F.col("score_sum"), 0, F.col("scores"), 2).alias("avg_review_score"),
        F.col("review_count").cast("long").alias("review_count"),
    )


def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame,
                 as_of: dt.date, only: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value per current customer location.

    Orders of every status join their lines and the customer's current
    version; recency counts calendar days from the last purchase to ``as_of``.
    ``only`` restricts the report to some customer ids.
    """
    cur = customers.filter(F.col("is_current")).select("customer_id", "city", "state")
    lines = _lines_per_order(items)
    j = orders.select("order_id", "customer_id", "purchase_ts").join(lines, "order_id")
    # One row per customer before the dimension join (a customer has one current version).
    per_customer = _among(j, "customer_id", only).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total").alias("total"),
        F.max("purchase_ts").alias("last_ts"),
    )
    agg = per_customer.join(cur, "customer_id")
    return agg.select(
        "customer_id", "city", "state", "frequency",
        rounded_money(F.col("total")).alias("monetary"),
        F.datediff(F.lit(as_of), F.col("last_ts").cast("date")).cast("long").alias("recency_days"),
    )


def customer_segments(rfm: DataFrame) -> DataFrame:
    """RFM rows plus a segment; the first matching rule wins, NULL tests fall through."""
    rec, freq, mon = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    segment = (F.when((rec <= 90) & (mon >= 500), "Champions")
               .when((rec <= 180) & (freq >= 2), "Loyal")
               .when(rec <= 90, "Recent")
               .when(rec > 365, "Churned")
               .otherwise("At Risk"))
    return rfm.select("*", segment.alias("segment"))


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Per payment type as written: orders, total, mean instalments (1 place), mean payment."""
    agg = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(exact_money(F.col("payment_value"))).alias("total"),
        F.count("payment_value").alias("n_values"),
        F.sum("payment_installments").cast("decimal(38,0)").alias("inst_sum"),
        F.count("payment_installments").alias("n_inst"),
    )
    return agg.select(
        "payment_type", "order_count",
        rounded_money(F.col("total")).alias("total_value"),
        rounded_ratio(F.col("inst_sum"), 0, F.col("n_inst"), 1).alias("avg_installments"),
        _money_mean(F.col("total"), F.col("n_values")).alias("avg_payment"),
    )


def seller_performance(items: DataFrame, orders: DataFrame, sellers_raw: DataFrame,
                       reviews: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Per seller and raw seller location: orders, revenue, mean review, late joined rows.

    Lines join orders of every status, every raw seller row of the seller id
    (a seller sent with two cities forms two groups) and every review of the
    order; ``late_deliveries`` counts joined rows on late orders.  ``only``
    restricts the report to some seller ids.
    """
    o = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("o_rows"),
        F.count_if(F.col("is_late")).alias("o_late"),
    )
    r = _reviews_per_order(reviews)
    j = items.select("order_id", "seller_id", "total_value").join(o, "order_id").join(r, "order_id", "left")
    rr = F.coalesce(F.col("r_rows"), F.lit(1))
    per_order = j.groupBy("seller_id", "order_id").agg(
        F.sum(exact_money(F.col("total_value")) * F.col("o_rows") * rr).alias("total"),
        F.sum(F.col("o_late") * rr).alias("late"),
        F.sum(F.col("o_rows") * F.col("r_sum")).alias("score_sum"),
        F.sum(F.col("o_rows") * F.coalesce(F.col("r_scores"), F.lit(0))).alias("scores"),
    )
    # One row per seller before the seller join: the largest seller never forms a wide join group.
    per_seller = _among(per_order, "seller_id", only).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_fulfilled"),
        F.sum("total").alias("total"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scores").alias("scores"),
        F.sum("late").alias("late"),
    )
    s = sellers_raw.groupBy("seller_id", "seller_city", "seller_state").agg(
        F.count(F.lit(1)).alias("s_rows"))
    m = F.col("s_rows")
    agg = per_seller.join(s, "seller_id").select(
        "seller_id", "seller_city", "seller_state", "orders_fulfilled",
        (F.col("total") * m).alias("total"),
        (F.col("score_sum") * m).alias("score_sum"),
        (F.col("scores") * m).alias("scores"),
        (F.col("late") * m).alias("late"),
    )
    return agg.select(
        "seller_id", "seller_city", "seller_state", "orders_fulfilled",
        rounded_money(F.col("total")).alias("total_revenue"),
        rounded_ratio(F.col("score_sum"), 0, F.col("scores"), 2).alias("avg_review"),
        F.col("late").cast("long").alias("late_deliveries"),
    )


# Display order of each report: stored tables promise no order, so readers
# sort with these when they show a report (the group key breaks ties).
# A leading '-' sorts descending; NULLs sort last either way.
DISPLAY_ORDER = {
    "rpt_daily_revenue": ("order_date",),
    "rpt_product_performance": ("-total_revenue", "product_id", "category_name_en"),
    "rpt_payment_analysis": ("-total_value", "payment_type"),
    "rpt_seller_performance": ("-total_revenue", "seller_id", "seller_city", "seller_state"),
}


def for_display(report: str, df: DataFrame) -> DataFrame:
    """A report sorted the way it is read: by day, or by revenue or value descending."""
    order = [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last()
             for c in DISPLAY_ORDER.get(report, ())]
    return df.orderBy(*order) if order else df


def revenue_versions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How each day of :func:`daily_revenue` grew load by load: one version per day and load that added pairs to it.

    A pair of an order row and a line arrives with the later of the two.
    ``total_orders`` and ``gross_revenue`` are those of all pairs that had
    arrived by ``load_ts``; ``revenue_change`` is the step from the version before.
    """
    lines = items.groupBy("order_id", F.col("dw_load_ts").alias("line_ts")).agg(
        F.sum(exact_money(F.col("total_value"))).alias("total"))
    o = orders.filter(F.col("order_status") == DELIVERED).groupBy(
        "order_id", F.col("purchase_ts").cast("date").alias("order_date"), F.col("dw_load_ts").alias("order_ts")).agg(
        F.count(F.lit(1)).alias("times"))
    pairs = o.join(lines, "order_id").groupBy("order_date", "order_id", F.greatest("order_ts", "line_ts").alias("load_ts")).agg(
        F.sum(F.col("total") * F.col("times")).alias("total"))
    # An order counts from the load that brought its first pair on.
    first = F.row_number().over(Window.partitionBy("order_date", "order_id").orderBy("load_ts")) == 1
    steps = pairs.withColumn("first", first).groupBy("order_date", "load_ts").agg(
        F.sum("total").alias("total"), F.count_if("first").alias("orders"))
    so_far = Window.partitionBy("order_date").orderBy("load_ts")
    known = steps.select("order_date", "load_ts", F.row_number().over(so_far).cast("long").alias("version"),
                         F.sum("orders").over(so_far).alias("total_orders"),
                         F.round(F.sum("total").over(so_far), 2).alias("gross"))
    change = F.coalesce("gross", F.lit(0)) - F.coalesce(F.lag("gross").over(so_far), F.lit(0))
    return known.select("order_date", "load_ts", "version", "total_orders", F.col("gross").cast("double").alias("gross_revenue"),
                        change.cast("double").alias("revenue_change"))


# What a reader looks at first in each sorted report: the item and its amount.
DISPLAY_ITEMS = {
    "rpt_daily_revenue": ("order_date", "gross_revenue"),
    "rpt_product_performance": ("product_id", "total_revenue"),
    "rpt_payment_analysis": ("payment_type", "total_value"),
    "rpt_seller_performance": ("seller_id", "total_revenue"),
}


def display_rows(report: str, df: DataFrame) -> DataFrame:
    """Item and amount of a report in reading order; ``place`` grows in that order once the rows are stored."""
    item, amount = DISPLAY_ITEMS[report]
    shown = F.col(item).cast("date") if item == "order_date" else F.col(item)  # the report holds days as midnights
    return for_display(report, df).select(F.lit(report).alias("report"), shown.cast("string").alias("item"),
                                          F.col(amount).alias("amount"), F.monotonically_increasing_id().alias("place"))


def with_positions(places: DataFrame) -> DataFrame:
    """Stored :func:`display_rows` with ``position`` from 1 per report.

    A place holds the number of its sorted part in the upper bits and the row
    within the part in the lower 33, so only the parts' sizes are summed up.
    """
    part = F.shiftright("place", 33)
    sizes = places.groupBy("report", part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("report").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("report", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return places.withColumn("part", part).join(starts, ["report", "part"]).select(
        "report", (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("position"), "item", "amount")


# Stored names of the five reports, with their columns.
REPORT_TABLES = {
    "rpt_daily_revenue": "order_date timestamp_ntz, total_orders bigint, unique_customers bigint, gross_revenue double, "
                         "aov double, late_delivery_pct double",
    "rpt_product_performance": "product_id string, category_name_en string, total_orders bigint, total_revenue double, "
                               "avg_price double, avg_review_score double, review_count bigint",
    "rpt_customer_segments": "customer_id string, city string, state string, frequency bigint, monetary double, "
                             "recency_days bigint, segment string",
    "rpt_payment_analysis": "payment_type string, order_count bigint, total_value double, avg_installments double, "
                            "avg_payment double",
    "rpt_seller_performance": "seller_id string, seller_city string, seller_state string, orders_fulfilled bigint, "
                              "total_revenue double, avg_review double, late_deliveries bigint",
}
