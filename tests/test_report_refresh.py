"""Reports brought up to date in place equal a full rebuild; all rows are made up."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from orderlake.functions import ntz_literal
from orderlake.functions.text import id_text, packed_id
from orderlake.plans import silver
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import report_refresh, silver_refresh, streams
from tests.rows import T0, T1, T2, raw

AS_OF = dt.date(2023, 7, 1)


def _order(oid, customer, day, status="delivered"):
    return {"order_id": oid, "customer_id": customer, "order_status": status, "order_purchase_timestamp": f"{day} 10:00:00",
            "order_delivered_customer_date": f"{day} 23:00:00", "order_estimated_delivery_date": f"{day} 12:00:00"}


def _item(oid, product, seller, price):
    return {"order_id": oid, "order_item_id": "1", "product_id": product, "seller_id": seller, "price": price,
            "freight_value": "1.00"}


def _land(spark, wh, load_ts, batch, **tables):
    for table, rows in tables.items():
        wh.land_raw(f"raw_{table}", raw(spark, f"raw_{table}", rows, load_ts), batch)


def _refresh(wh, as_of=AS_OF):
    silver_refresh.refresh_silver(wh)
    return report_refresh.refresh_changed_reports(wh, as_of)


def _reports(wh):
    return {name: sorted(map(repr, wh.read_report(name).collect())) for name in report_refresh.KEYS}


def _assert_equal_to_full_rebuild(wh, as_of=AS_OF):
    kept = _reports(wh)
    report_refresh.refresh_gold(wh, as_of)
    assert kept == _reports(wh)


def _first_day(spark, name):
    wh = Warehouse.fresh(spark, f"test-{name}")
    _land(spark, wh, T0, "1",
          orders=[_order("a", "ann", "2023-01-01"), _order("b", "bob", "2023-01-02")],
          order_items=[_item("a", "p", "s", "10.00"), _item("b", "q", "t", "20.00")],
          customers=[{"customer_id": c, "customer_city": "x", "customer_state": "SP"} for c in ("ann", "bob")],
          products=[{"product_id": p} for p in "pq"], sellers=[{"seller_id": s, "seller_city": "x"} for s in "st"],
          payments=[{"order_id": "a", "payment_type": None, "payment_value": "11.00", "payment_installments": "1"}],
          reviews=[{"review_id": "r", "order_id": "a", "review_score": "5"}], category_translation=[])
    assert _refresh(wh).count() == 0
    return wh


def test_only_rows_that_new_loads_reach_change(spark):
    wh = _first_day(spark, "reports")
    # A late line for an old order, a late review, a customer who moved and a payment without a type.
    _land(spark, wh, T1, "2", order_items=[_item("a", "p", "s", "5.00")],
          reviews=[{"review_id": "r2", "order_id": "b", "review_score": "1"}],
          customers=[{"customer_id": "bob", "customer_city": "y", "customer_state": "SP"}],
          payments=[{"order_id": "b", "payment_type": None, "payment_value": "21.00"}])
    changes = {tuple(r) for r in _refresh(wh).collect()}
    assert changes == {
        ("rpt_daily_revenue", "2023-01-01", None, None, "changed", 11.0, 17.0),
        ("rpt_customer_segments", "ann", "X", "SP", "changed", 11.0, 17.0),
        ("rpt_customer_segments", "bob", "X", "SP", "removed", 21.0, None),
        ("rpt_customer_segments", "bob", "Y", "SP", "added", None, 21.0),
        ("rpt_product_performance", "p", None, None, "changed", 10.0, 15.0),
        ("rpt_product_performance", "q", None, None, "changed", 20.0, 20.0),
        ("rpt_payment_analysis", None, None, None, "changed", 11.0, 32.0),
        ("rpt_seller_performance", "s", "x", None, "changed", 11.0, 17.0),
        ("rpt_seller_performance", "t", "x", None, "changed", 21.0, 21.0),
    }
    assert _refresh(wh).count() == 0
    _assert_equal_to_full_rebuild(wh)


def test_corrected_loads_take_their_old_report_rows_away(spark):
    wh = _first_day(spark, "corrected")
    wh.replace_loads("raw_orders", raw(spark, "raw_orders", [_order("b", "bob", "2023-01-05")], T0), "again")
    wh.replace_loads("raw_sellers", raw(spark, "raw_sellers", [{"seller_id": "t", "seller_city": "x"}], T0), "again")
    changes = {tuple(r)[:2] + (r.change,) for r in _refresh(wh).collect()}
    assert changes >= {("rpt_daily_revenue", "2023-01-01", "removed"), ("rpt_daily_revenue", "2023-01-02", "removed"),
                       ("rpt_daily_revenue", "2023-01-05", "added"), ("rpt_seller_performance", "s", "removed")}
    _assert_equal_to_full_rebuild(wh)


def test_a_later_date_ages_customers_without_new_rows(spark):
    wh = _first_day(spark, "aged")
    later = dt.date(2024, 6, 1)
    assert _refresh(wh, later).count() == 0
    assert {r.segment for r in wh.read_report("rpt_customer_segments").collect()} == {"Churned"}
    _assert_equal_to_full_rebuild(wh, later)


def test_readers_keep_the_report_they_opened_while_it_is_replaced(spark):
    wh = Warehouse.fresh(spark, "test-copies")
    opened = wh.write_report("r", spark.range(3))
    wh.write_report("r", spark.range(5))
    assert (opened.count(), wh.read_report("r").count()) == (3, 5)


def test_replacing_loads_by_no_rows_leaves_the_table_readable(spark):
    wh = Warehouse.fresh(spark, "test-no-rows")
    _land(spark, wh, T0, "1", sellers=[{"seller_id": "s"}])
    wh.replace_loads("raw_sellers", raw(spark, "raw_sellers", [], T0), "again")
    assert wh.read_raw("raw_sellers").count() == 1


def test_ledger_and_payment_totals_count_a_load_stored_again_once(spark):
    wh = _first_day(spark, "ledger")
    _land(spark, wh, T1, "2", orders=[_order("a", "ann", "2023-01-01"), _order("c", "ann", "2023-01-03"),
                                      _order("c", "ann", "2023-01-03")])
    _land(spark, wh, T2, "3", orders=[_order("d", "ann", "Null")])
    silver_refresh.refresh_silver(wh)
    before = [sorted(map(repr, f(wh).collect())) for f in (silver_refresh.load_ledger, streams.payment_totals)]
    for table in ("raw_orders", "raw_payments", "raw_customers"):
        rows = wh.read_raw(table)
        newest = ntz_literal(rows.agg({"_load_ts": "max"}).first()[0])
        wh.replace_loads(table, rows.filter(rows["_load_ts"] == newest), "again")
    silver_refresh.refresh_silver(wh)
    assert before == [sorted(map(repr, f(wh).collect())) for f in (silver_refresh.load_ledger, streams.payment_totals)]
    orders = {tuple(r)[1:] for r in silver_refresh.load_ledger(wh).filter("name = 'fact_orders'").collect()}
    assert orders == {(T0, "CONSUMED", 2, 2, 0), (T1, "CONSUMED", 3, 3, 2), (T2, "HELD", 1, 0, 0)}
    assert [tuple(r) for r in streams.payment_totals(wh).collect()] == [(T0.date(), None, 1, 11.0)]


def _moves(frame, column):
    """How often a plan deals rows out by ``column`` for a join or a grouping."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(rf"Exchange hashpartitioning\({column}#\d+, \d+\), ENSURE_REQUIREMENTS", plan))


def test_reports_join_orders_where_they_lie(spark):
    wh = _first_day(spark, "held")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        with report_refresh.held_by_order(silver_refresh.read_silver_tables(wh)) as held:
            for table in report_refresh.BY_ORDER:
                held[table].count()
            frames = report_refresh.report_frames(held, wh.read_raw("raw_sellers"), AS_OF)
            assert {name: _moves(frame, "order_id") for name, frame in frames.items()} == dict.fromkeys(frames, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_packed_ids_are_told_apart_and_read_back(spark):
    ids = ["0aff", "0AFF", "0af", "0aff\n", "", "é", "\x01\n", "ffffffffffffffffffffffffffffffff", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id(F.col("id")))
    assert rows.select("packed").distinct().count() == len(ids)
    assert rows.filter(~F.col("id").eqNullSafe(id_text(F.col("packed")))).count() == 0
    assert rows.filter("length(id) = 32").select(F.length("packed")).first()[0] == 17


def test_customer_rows_move_once_for_their_history(spark):
    customers = [{"customer_id": c, "customer_city": city} for c, city in (("a", "x"), ("a", "y"), (None, "x"), ("NULL", "z"))]
    rows = raw(spark, "raw_customers", customers, T0)
    frame = silver.dim_customers(silver.clean_customers(rows, for_history=True))
    assert sorted(map(repr, frame.collect())) == sorted(map(repr, silver.dim_customers(silver.clean_customers(rows)).collect()))
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1
