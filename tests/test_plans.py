"""Physical plans: built-in expressions only, no all-pairs joins, filters reach the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import analytics, gold
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _silver(spark):
    return jobs.Silver(spark, data_dir("sf0.001"))


def test_reports_use_no_python_and_no_pairs(spark):
    s = _silver(spark)
    frames = [
        gold.daily_revenue(s.fact_orders, s.fact_order_items),
        gold.product_performance(s.dim_products, s.fact_order_items, s.fact_orders, s.fact_reviews),
        gold.customer_segments(gold.customer_rfm(s.fact_orders, s.fact_order_items, s.dim_customers,
                                                 jobs.DEFAULT_AS_OF)),
        gold.payment_analysis(s.fact_payments),
        gold.seller_performance(s.fact_order_items, s.fact_orders, s.raw.sellers, s.fact_reviews),
        analytics.top_products_per_category(s.fact_orders, s.fact_order_items, s.dim_products),
        analytics.payment_reconciliation(s.fact_order_items, s.fact_payments),
        analytics.cohort_retention_monthly(s.fact_orders, s.dim_customers),
    ]
    for df in frames:
        plan = _plan(df)
        for word in FORBIDDEN:
            assert word not in plan, word


def test_status_filter_and_columns_reach_the_scan(spark):
    s = _silver(spark)
    df = s.raw.orders.filter(F.col("order_status") == "delivered").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_translation_lookup_is_broadcast(spark):
    plan = _plan(_silver(spark).dim_products)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
