"""Cheap estimates: distinct buyers, delay quantiles and heavy sellers.

Each rests on a partial aggregation (HyperLogLog registers, quantile summaries
or plain counts), so the shuffle carries one small sketch or count per group
and task, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.snapshots import current_locations, current_orders

# Registers of the distinct-count sketch, as a power of two; its standard error is about 0.7%.
DISTINCT_LOG_REGISTERS = 14
# Rank accuracy of the quantile summary: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_buyers(fact_orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per purchase day of delivered orders; a day without known buyers has 0."""
    d = (fact_orders.filter((F.col("order_status") == "delivered") & F.col("purchase_ts").isNotNull())
         .select(F.col("purchase_ts").cast("date").alias("order_date"), "customer_id"))
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_LOG_REGISTERS)
    return d.groupBy("order_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_buyers"))


def approx_delay_quantiles_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Exact order counts and approximate median and 90th percentile delay per customer state."""
    o = (current_orders(fact_orders)
         .filter((F.col("order_status") == "delivered") & F.col("delivery_delay_days").isNotNull())
         .select("customer_id", "delivery_delay_days"))
    loc = current_locations(dim_customers).select("customer_id", "state")
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = o.join(loc, "customer_id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("state", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


def approx_heavy_sellers(raw_items: DataFrame, min_share_pct: float = 0.75) -> DataFrame:
    """Sellers holding at least ``min_share_pct`` percent of all raw order lines.

    Per-seller counts are a partial aggregate, so the shuffle carries one row
    per seller and task; the grand total is the sum of the same counts.
    """
    # One row per seller, stored once so the total and the shares read the same counts.
    counts = raw_items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("seller_id", F.lit(0.0).alias("share_pct")).filter(F.lit(False))
    share = F.col("n") * F.lit(100.0) / F.lit(total)
    return (counts.filter(F.col("seller_id").isNotNull())
            .select("seller_id", share.alias("share_pct"))
            .filter(F.col("share_pct") >= min_share_pct))
