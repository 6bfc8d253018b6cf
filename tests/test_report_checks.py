"""Small hand-worked cases for the checks of reports and silver tables; all rows are made up."""

from __future__ import annotations

import datetime as dt

from orderlake.plans import analytics, audit, snapshots

DAY = dt.datetime(2023, 1, 2, 2)


def test_repeated_lines_show_as_excess(spark):
    orders = spark.createDataFrame([("o1", "delivered", DAY, DAY), ("o2", "shipped", DAY, DAY)],
                                   "order_id string, order_status string, purchase_ts timestamp_ntz, dw_load_ts timestamp_ntz")
    line = ("o1", 1, "p1", "s1", 10.0, 2.0, 12.0)
    lines = spark.createDataFrame([line, line, ("o2", 1, "p2", "s1", 5.0, 1.0, 6.0)], list(snapshots.LINE_COLUMNS))
    products = spark.createDataFrame([("p1", 20.0)], "product_id string, total_revenue double")
    sellers = spark.createDataFrame([("s1", 18.0)], "seller_id string, total_revenue double")
    got = {tuple(r) for r in analytics.report_inflation(products, sellers, orders, lines).collect()}
    assert got == {("product", "p1", 20.0, 10.0, 10.0)}


def test_backlog_counts_loads_after_the_last_success(spark):
    later = DAY + dt.timedelta(days=1)
    runs = spark.createDataFrame([("t_fact_orders", "SUCCEEDED", DAY), ("t_fact_orders", "FAILED", later)],
                                 "name string, state string, scheduled_time timestamp_ntz")
    feed = spark.createDataFrame([(DAY,), (later,), (later,)], "_load_ts timestamp_ntz")
    empty = feed.limit(0)
    feeds = {name: empty for _, name in audit.SILVER_TASKS.values()} | {"raw_orders": feed, "raw_products": feed}
    got = {r["name"]: tuple(r)[1:] for r in audit.silver_backlog(runs, feeds).collect()}
    assert len(got) == 6
    assert got["fact_orders"] == (DAY, 2, 1, later)
    assert got["dim_products"] == (None, 3, 2, DAY)
    assert got["fact_reviews"] == (None, 0, 0, None)


def test_status_counts_read_only_four_order_columns(spark):
    orders = spark.createDataFrame([], "order_id string, customer_id string, order_status string, "
                                       "purchase_ts timestamp_ntz, is_late boolean, dw_load_ts timestamp_ntz")
    assert snapshots.current_orders(orders, []).columns == ["order_id", "order_status", "purchase_ts", "dw_load_ts"]
