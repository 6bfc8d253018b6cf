"""Business analyses over the current silver snapshots.

Unlike the stored reports, these read the present state: the newest load of
each order, each distinct line once, the newest product row and each
customer's current location (see :mod:`orderlake.plans.snapshots`).  Lines
are aggregated per order before joining where the result allows, so joins
see one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (
    exact_money,
    is_valid_ts,
    nullify,
    rounded_money,
    rounded_ratio,
    seconds_between,
    strip_spaces,
    unscaled,
)
from orderlake.functions.exact import MONEY_SCALE
from orderlake.operators import keep_first
from orderlake.plans.snapshots import (
    current_locations,
    current_orders,
    distinct_lines,
    distinct_payments,
    newest_products,
    newest_reviews,
)

DELIVERED = "delivered"


def _delivered(fact_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return current_orders(fact_orders, columns).filter(F.col("order_status") == DELIVERED)


def _line_totals(fact_order_items: DataFrame) -> DataFrame:
    """Distinct lines summed per order: line count and exact total."""
    return distinct_lines(fact_order_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(exact_money(F.col("total_value"))).alias("total"),
    )


def monthly_revenue_by_category(fact_orders: DataFrame, fact_order_items: DataFrame,
                                dim_products: DataFrame) -> DataFrame:
    """Delivered revenue, orders and lines per purchase month and English category."""
    o = _delivered(fact_orders, []).select("order_id", F.trunc("purchase_ts", "month").alias("purchase_month"))
    p = newest_products(dim_products).select("product_id", "category_name_en")
    j = distinct_lines(fact_order_items).join(o, "order_id").join(p, "product_id", "left")
    return j.groupBy("purchase_month", "category_name_en").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        rounded_money(F.sum(exact_money(F.col("total_value")))).alias("revenue"),
    )


def revenue_by_customer_state(fact_orders: DataFrame, fact_order_items: DataFrame,
                              dim_customers: DataFrame) -> DataFrame:
    """Delivered revenue, orders and buyers per customer state (current location)."""
    o = _delivered(fact_orders, ["customer_id"]).select("order_id", "customer_id")
    loc = current_locations(dim_customers).select("customer_id", "state")
    j = o.join(_line_totals(fact_order_items), "order_id").join(loc, "customer_id", "left")
    return j.groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        rounded_money(F.sum("total")).alias("revenue"),
    )


def delivery_delay_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivered orders with a known delay per customer state: mean, late share and worst delay."""
    o = _delivered(fact_orders).filter(F.col("delivery_delay_days").isNotNull())
    loc = current_locations(dim_customers).select("customer_id", "state")
    j = o.select("customer_id", "delivery_delay_days", "is_late").join(loc, "customer_id", "left")
    agg = j.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_delay_days").alias("mean_delay_days"),
        F.count_if(F.col("is_late")).alias("late"),
        F.max("delivery_delay_days").alias("max_delay_days"),
    )
    return agg.select("state", "orders", "mean_delay_days",
                      rounded_ratio(F.col("late") * 100, 0, F.col("orders"), 2).alias("late_pct"),
                      "max_delay_days")


def seller_late_rate(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Per seller: delivered orders with a known delay and the share that arrived late."""
    o = (_delivered(fact_orders).filter(F.col("delivery_delay_days").isNotNull())
         .select("order_id", "is_late"))
    pairs = fact_order_items.select("order_id", "seller_id").distinct()
    agg = pairs.join(o, "order_id").groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("is_late"), F.col("order_id"))).alias("late_orders"),
    )
    return agg.select("seller_id", "orders", "late_orders",
                      rounded_ratio(F.col("late_orders") * 100, 0, F.col("orders"), 2).alias("late_pct"))


def top_products_per_category(fact_orders: DataFrame, fact_order_items: DataFrame,
                              dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest delivered revenue in each English category."""
    o = _delivered(fact_orders, []).select("order_id")
    p = newest_products(dim_products).select("product_id", "category_name_en")
    j = distinct_lines(fact_order_items).join(o, "order_id").join(p, "product_id")
    per_product = j.groupBy("category_name_en", "product_id").agg(
        rounded_money(F.sum(exact_money(F.col("price")))).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.partitionBy("category_name_en").orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    ranked = per_product.select("*", F.row_number().over(w).alias("sales_rank")).filter(F.col("sales_rank") <= k)
    return ranked.select("category_name_en", F.col("sales_rank").cast("int"), "product_id", "revenue", "orders")


def payment_reconciliation(fact_order_items: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their line values by a cent or more, or lack a side."""
    items = (distinct_lines(fact_order_items).filter(F.col("order_id").isNotNull())
             .groupBy("order_id").agg(F.sum(exact_money(F.col("price")) + exact_money(
                 F.coalesce(F.col("freight_value"), F.lit(0.0)))).alias("items_value")))
    paid = (distinct_payments(fact_payments).filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum(exact_money(F.coalesce(F.col("payment_value"), F.lit(0.0))))
                                     .alias("paid_value")))
    j = items.join(paid, "order_id", "full")
    diff = F.coalesce(F.col("paid_value"), F.lit(0)) - F.coalesce(F.col("items_value"), F.lit(0))
    keep = (F.abs(diff) >= F.lit(0.01)) | F.col("items_value").isNull() | F.col("paid_value").isNull()
    return j.filter(keep).select(
        "order_id", F.col("items_value").cast("double"), F.col("paid_value").cast("double"),
        diff.cast("double").alias("difference"))


def _orders_by_person(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    loc = current_locations(dim_customers).select("customer_id", "customer_unique_id")
    orders = current_orders(fact_orders, ["customer_id"]).select("order_id", "customer_id", "purchase_ts")
    return orders.join(loc, "customer_id")


def repeat_buyers(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per person across accounts: accounts used, orders, first and last purchase, repeat flag."""
    agg = _orders_by_person(fact_orders, dim_customers).groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count_distinct("order_id").alias("orders"),
        F.min("purchase_ts").alias("first_purchase"),
        F.max("purchase_ts").alias("last_purchase"),
    )
    return agg.select("*", (F.col("orders") >= 2).alias("is_repeat"))


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention_monthly(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Cohorts by month of first purchase and how many of each buy in each later month."""
    pm = (_orders_by_person(fact_orders, dim_customers).filter(F.col("purchase_ts").isNotNull())
          .select("customer_unique_id", F.trunc("purchase_ts", "month").alias("month")).distinct())
    first = pm.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = pm.join(first, pm["customer_unique_id"].eqNullSafe(first["customer_unique_id"])).select(
        "cohort", (_month_index(F.col("month")) - _month_index(F.col("cohort"))).cast("int").alias("months_since"))
    buyers = j.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("buyers"))
    return buyers.join(sizes, "cohort").select("cohort", "months_since", "buyers", "cohort_size")


def order_status_daily(fact_orders: DataFrame) -> DataFrame:
    """Current orders per purchase day and status."""
    return (current_orders(fact_orders, [])
            .groupBy(F.col("purchase_ts").cast("date").alias("order_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


# Rank accuracy of the sketch that brackets the median; the exact ranking
# then runs over about 6/MEDIAN_ACCURACY of each group's rows.
MEDIAN_ACCURACY = 10_000


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per group: row count, exact median (mean of the two middle values when even) and maximum.

    A quantile sketch per group (rank error at most 1/accuracy of the group)
    gives a low and a high bound that surely enclose the two middle ranks.
    Rows below the low bound are only counted, a partial aggregate; rows
    inside the band are counted per value and ranked.  A group holding a
    large share of all rows therefore never forms one large window.
    """
    margin = 3.0 / accuracy
    bounds = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(value).alias("_max"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(group, "_n", "_max", F.col("_q")[0].alias("_lo"),
             F.col("_q")[1].alias("_hi"))
    # One row per group: Spark broadcasts the bounds when their measured size is small.
    tagged = df.join(bounds.select(group, "_lo", "_hi"), group)
    below = (tagged.filter(F.col(value) < F.col("_lo")).groupBy(group)
             .agg(F.count(F.lit(1)).alias("_below")))
    band = (tagged.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
            .groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (band.join(below, group, "left").join(bounds.select(group, "_n"), group)
              .select(group, value, "_c", "_n",
                      (F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(running)).alias("_upto")))
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_c")

    def holds(k):
        return (before < k) & (k <= F.col("_upto"))

    middle = ranked.groupBy(group).agg(
        F.min(F.when(holds(low), F.col(value))).alias("_low"),
        F.min(F.when(holds(high), F.col(value))).alias("_high"),
    )
    return bounds.join(middle, group, "left").select(
        group, F.col("_n").alias("rows"), ((F.col("_low") + F.col("_high")) / 2).alias("median"),
        F.col("_max").alias("max"))


def approval_lag_daily(fact_orders: DataFrame) -> DataFrame:
    """Per purchase day: orders with both times, median and largest approval lag in hours."""
    o = current_orders(fact_orders, ["customer_id", "approved_ts"]).filter(
        F.col("purchase_ts").isNotNull() & F.col("approved_ts").isNotNull())
    lag = seconds_between(F.col("purchase_ts"), F.col("approved_ts")).cast("double") / F.lit(3600.0)
    lags = o.select(F.col("purchase_ts").cast("date").alias("order_date"), lag.alias("lag"))
    m = exact_median(lags, "order_date", "lag")
    return m.select("order_date", F.col("rows").alias("orders"), F.col("median").alias("median_hours"),
                    F.col("max").alias("max_hours"))


def review_score_by_lateness(fact_orders: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Review counts, mean score and low-score share for late, on-time and unknown deliveries."""
    o = current_orders(fact_orders).select("order_id", "is_late", "delivery_delay_days")
    r = newest_reviews(fact_reviews).select("order_id", "review_score")
    delivery = (F.when(F.col("is_late"), "late")
                .when(F.col("delivery_delay_days").isNotNull(), "on_time").otherwise("unknown"))
    agg = r.join(o, "order_id").groupBy(delivery.alias("delivery")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("low"),
        F.count("review_score").alias("scored"),
    )
    return agg.select("delivery", "reviews", "mean_score",
                      rounded_ratio(F.col("low") * 100, 0, F.col("scored"), 2).alias("low_pct"))


def seller_states(raw_sellers: DataFrame) -> DataFrame:
    """Per seller id, the state of its newest raw row, upper-cased and space-trimmed."""
    s = raw_sellers.select(nullify(F.col("seller_id")).alias("seller_id"),
                           nullify(F.col("seller_state")).alias("seller_state"), "_load_ts")
    newest = keep_first(s, ["seller_id"], ["seller_state"], newest="_load_ts")
    return newest.select("seller_id", strip_spaces(F.upper("seller_state")).alias("seller_state"))


def seller_customer_state_flows(fact_orders: DataFrame, fact_order_items: DataFrame,
                                dim_customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Delivered revenue and orders from each seller state to each customer state."""
    o = _delivered(fact_orders, ["customer_id"]).select("order_id", "customer_id")
    loc = current_locations(dim_customers).select("customer_id", F.col("state").alias("customer_state"))
    lines = distinct_lines(fact_order_items).select("order_id", "seller_id", "total_value")
    j = (lines.join(o, "order_id").join(seller_states(raw_sellers), "seller_id", "left")
         .join(loc, "customer_id", "left"))
    return j.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        rounded_money(F.sum(exact_money(F.col("total_value")))).alias("revenue"),
    )


def installment_profile(fact_payments: DataFrame) -> DataFrame:
    """Payments per normalised type and instalment count, with amount and share within the type."""
    p = distinct_payments(fact_payments).select(
        strip_spaces(F.lower("payment_type")).alias("payment_type"), "payment_installments", "payment_value")
    agg = p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        rounded_money(F.sum(exact_money(F.col("payment_value")))).alias("amount"),
    )
    per_type = F.sum("payments").over(Window.partitionBy("payment_type"))
    return agg.select("*", rounded_ratio(F.col("payments") * 100, 0, per_type, 2).alias("share_pct"))


def freight_share_by_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per English category: sold lines, freight as a share of price, mean weight."""
    p = newest_products(dim_products).select("product_id", "category_name_en", "weight_g")
    j = distinct_lines(fact_order_items).join(p, "product_id")
    has_freight = F.col("freight_value").isNotNull()
    agg = j.groupBy("category_name_en").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(has_freight, exact_money(F.col("freight_value")))).alias("freight"),
        F.sum(F.when(has_freight, exact_money(F.col("price")))).alias("price"),
        F.avg("weight_g").alias("mean_weight_g"),
    )
    pct = rounded_ratio(unscaled(F.col("freight"), MONEY_SCALE) * 100, 0, unscaled(F.col("price"), MONEY_SCALE), 2)
    return agg.select("category_name_en", "lines", pct.alias("freight_pct"), "mean_weight_g")


def report_inflation(product_performance: DataFrame, seller_performance: DataFrame, fact_orders: DataFrame,
                     fact_order_items: DataFrame) -> DataFrame:
    """Products and sellers whose reported revenue differs from the value of their lines counted once.

    A product's lines count when their order is now delivered, a seller's
    whatever the status.  ``excess`` is reported minus line revenue.
    """
    orders = current_orders(fact_orders, []).select("order_id", "order_status")
    lines = distinct_lines(fact_order_items).join(orders, "order_id")

    def gap(kind: str, report: DataFrame, sold: DataFrame, value: str) -> DataFrame:
        key = f"{kind}_id"
        reported = report.groupBy(key).agg(F.sum(F.coalesce(exact_money(F.col("total_revenue")), F.lit(0))).alias("said"))
        once = sold.groupBy(key).agg(F.round(F.sum(exact_money(F.col(value))), 2).alias("line"))
        both = reported.join(once, key, "left").withColumn("line", F.coalesce("line", F.lit(0)))
        return both.filter("said != line").select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col("said").cast("double").alias("reported_revenue"),
            F.col("line").cast("double").alias("line_revenue"), (F.col("said") - F.col("line")).cast("double").alias("excess"))

    delivered = lines.filter(F.col("order_status") == DELIVERED)
    return gap("product", product_performance, delivered, "price").unionByName(
        gap("seller", seller_performance, lines, "total_value"))


def order_lines_wide(fact_orders: DataFrame, fact_order_items: DataFrame, dim_products: DataFrame,
                     dim_customers: DataFrame, fact_reviews: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Each distinct line of a current order with its order, category, seller, review and the customer's location at purchase.

    Every lookup has one row per key, so none drops or multiplies lines; what
    has no match is NULL.  A purchase before the customer's first version, or
    without a time, gets that first version.
    """
    orders = current_orders(fact_orders).select("order_id", "customer_id", "order_status", "purchase_ts", "is_late")
    # The first version holds from the beginning of time.
    first = F.min("dw_start_ts").over(Window.partitionBy("customer_id"))
    versions = dim_customers.select(
        F.col("customer_id").alias("_customer"), F.col("city").alias("customer_city"), F.col("state").alias("customer_state"),
        (F.col("dw_start_ts") == first).alias("_first"), "dw_start_ts", "dw_end_ts")
    bought = F.col("purchase_ts")
    valid = (F.when(F.col("_first"), bought.isNull() | F.col("dw_end_ts").isNull() | (bought < F.col("dw_end_ts")))
             .otherwise((bought >= F.col("dw_start_ts")) & (F.col("dw_end_ts").isNull() | (bought < F.col("dw_end_ts")))))
    located = orders.join(versions, (F.col("customer_id") == F.col("_customer")) & valid, "left")
    scores = keep_first(fact_reviews.select("order_id", "review_id", "review_score", "dw_load_ts"), ["order_id"],
                        ["review_id"], newest="dw_load_ts").select("order_id", "review_score")
    categories = newest_products(dim_products).select("product_id", "category_name_en")
    sellers = keep_first(raw_sellers.select("seller_id", nullify(F.col("seller_state")).alias("seller_state"), "_load_ts"),
                         ["seller_id"], newest="_load_ts").select("seller_id", "seller_state")
    return (distinct_lines(fact_order_items).join(located.join(scores, "order_id", "left"), "order_id")
            .join(categories, "product_id", "left").join(sellers, "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "total_value",
                    "customer_id", "order_status", "purchase_ts", "is_late", "category_name_en", "seller_state",
                    "customer_city", "customer_state", "review_score"))


def late_delivery_causes(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Per seller, late deliveries by where they began: at the hand-over to the carrier or on its way.

    Orders carry ``order_delivered_carrier_date`` and lines ``shipping_limit_date``
    as text; what is no valid time counts as unknown.
    """
    def time(column: str) -> Column:
        return F.when(is_valid_ts(F.col(column)), F.col(column).try_cast("timestamp_ntz"))

    carrier = fact_orders.withColumn("carrier_ts", time("order_delivered_carrier_date")).drop("order_delivered_carrier_date")
    late = _delivered(carrier).filter("is_late").select("order_id", "carrier_ts")
    limits = fact_order_items.groupBy("order_id", "seller_id").agg(F.max(time("shipping_limit_date")).alias("limit_ts"))
    in_time = F.col("carrier_ts") <= F.col("limit_ts")
    return limits.join(late, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders"), F.count_if(~in_time).alias("late_handover"),
        F.count_if(in_time).alias("late_transport"), F.count_if(in_time.isNull()).alias("unknown"))
