"""Reruns, replays, restarts and late rows over a small warehouse (all input is made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake.plans import silver
from orderlake.plans.audit import run_history
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import daily_run, report_refresh, silver_refresh, streams
from orderlake.streaming.incremental import process_new_rows
from orderlake.streaming.silver_refresh import refresh_silver, replay_load, run_log
from tests.rows import T0, T1, T2, raw


def _order(oid, load, purchase="2023-01-01 10:00:00", delivered="2023-01-12 00:00:00", status="delivered"):
    return {"order_id": oid, "customer_id": "c-" + oid, "order_status": status,
            "order_purchase_timestamp": purchase, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": "2023-01-10 00:00:00", "_load_ts": load}


def _item(oid, n, load, price="10.00"):
    return {"order_id": oid, "order_item_id": str(n), "product_id": "p", "seller_id": "s",
            "price": price, "freight_value": "1.00", "_load_ts": load}


def _wh(spark, name):
    return Warehouse.fresh(spark, f"test-{name}")


def test_rerun_adds_nothing_and_new_rows_are_consumed_once(spark):
    wh = _wh(spark, "rerun")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T0), _order("b", T0)], T0), "1")
    first = {r.table: r.rows_loaded for r in refresh_silver(wh, ("fact_orders",))}
    again = {r.table: r.rows_loaded for r in refresh_silver(wh, ("fact_orders",))}
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("c", T1)], T1), "2")
    third = {r.table: r.rows_loaded for r in refresh_silver(wh, ("fact_orders",))}
    assert (first["fact_orders"], again["fact_orders"], third["fact_orders"]) == (2, 0, 1)
    assert sorted(r.order_id for r in wh.read_silver("fact_orders").collect()) == ["a", "b", "c"]
    log = run_log(wh)
    assert log.filter(F.col("state") == "SUCCEEDED").count() == 3
    assert run_history(log, wh.now()).count() == 3


def test_failed_table_is_recorded_and_others_complete(spark):
    wh = _wh(spark, "failure")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T0, purchase="junk")], T0), "1")
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("a", 1, T0)], T0), "1")
    records = {r.table: r for r in refresh_silver(wh, ("fact_orders", "fact_order_items"))}
    assert records["fact_orders"].state == "FAILED" and "cannot parse" in records["fact_orders"].error_message
    assert records["fact_order_items"].state == "SUCCEEDED" and records["fact_order_items"].rows_loaded == 1


def test_replaying_a_load_twice_changes_nothing(spark):
    wh = _wh(spark, "replay")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T0), _order("b", T1), _order("b", T1)], T0), "1")
    refresh_silver(wh, ("fact_orders",))
    before = sorted(map(tuple, wh.read_silver("fact_orders").collect()))
    replay_load(wh, T1, ("fact_orders",))
    replay_load(wh, T1, ("fact_orders",))
    assert sorted(map(tuple, wh.read_silver("fact_orders").collect())) == before


def test_late_line_counts_on_its_purchase_day_at_next_refresh(spark):
    wh = _wh(spark, "late")
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("a", 1, T0)], T0), "1")
    for t in ("raw_orders", "raw_customers", "raw_products", "raw_payments", "raw_reviews",
              "raw_sellers", "raw_category_translation"):
        wh.land_raw(t, raw(spark, t, [], T0), "1")
    refresh_silver(wh)
    report_refresh.refresh_gold(wh)
    assert wh.read_report("rpt_daily_revenue").count() == 0
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T1)], T1), "2")
    refresh_silver(wh)
    report_refresh.refresh_gold(wh)
    rows = wh.read_report("rpt_daily_revenue").collect()
    assert [(r.order_date, r.total_orders, r.gross_revenue) for r in rows] == [(dt.datetime(2023, 1, 1), 1, 11.0)]


def test_alerts_and_review_dedup_emit_once_across_runs(spark):
    wh = _wh(spark, "streams")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T0), _order("b", T0, delivered=None)], T0), "1")
    wh.land_raw("raw_reviews", raw(spark, "raw_reviews", [
        {"review_id": "r", "order_id": "a", "review_score": "5", "_load_ts": T0}], T0), "1")
    assert streams.late_delivery_alerts(wh).count() == 1
    assert streams.review_first_arrivals(wh).count() == 1
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T1), _order("b", T1)], T1), "2")
    wh.land_raw("raw_reviews", raw(spark, "raw_reviews", [
        {"review_id": "r", "order_id": "b", "review_score": "1", "_load_ts": T1}], T1), "2")
    alerts = {r.order_id: r.alert_load_ts for r in streams.late_delivery_alerts(wh).collect()}
    reviews = streams.review_first_arrivals(wh).collect()
    assert alerts == {"a": T0, "b": T1}
    assert [(r.review_id, r.order_id, r.first_load_ts) for r in reviews] == [("r", "a", T0)]


def test_customer_change_feed_resumes_at_next_batch(spark):
    wh = _wh(spark, "changes")
    def cust(city, load):
        return {"customer_id": "A", "customer_unique_id": "u", "customer_zip_code_prefix": "00001",
                "customer_city": city, "customer_state": "s", "_load_ts": load}
    wh.land_raw("raw_customers", raw(spark, "raw_customers", [cust("x", T0)], T0), "1")
    assert [r.change_type for r in streams.customer_change_feed(wh).collect()] == ["new"]
    wh.land_raw("raw_customers", raw(spark, "raw_customers", [cust("x", T1), cust("y", T2)], T1), "2")
    got = sorted((r.change_ts, r.change_type, r.city, r.previous_city)
                 for r in streams.customer_change_feed(wh).collect())
    assert got == [(T0, "new", "X", None), (T2, "move", "Y", "X")]
    dim = sorted((r.city, r.is_current) for r in wh.read_silver("dim_customers").collect())
    assert dim == [("X", False), ("Y", True)]


def test_run_history_window(spark):
    now = dt.datetime(2023, 1, 2, 3, 0)
    runs = spark.createDataFrame([(i, "t", "SUCCEEDED", now - dt.timedelta(hours=h), None, None, 1)
                                  for i, h in enumerate((1, 23, 25))],
                                 "run_id bigint, name string, state string, scheduled_time timestamp_ntz, "
                                 "completed_time timestamp_ntz, error_message string, rows_loaded bigint")
    got = [r.run_id for r in run_history(runs, now).collect()]
    assert got == [0, 1]


def test_two_batches_equal_one_when_keys_are_disjoint(spark):
    one = _wh(spark, "one-batch")
    one.land_raw("raw_order_items", raw(spark, "raw_order_items",
                                        [_item("a", 1, T0), _item("b", 1, T1)], T0), "1")
    refresh_silver(one, ("fact_order_items",))
    two = _wh(spark, "two-batches")
    two.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("a", 1, T0)], T0), "1")
    refresh_silver(two, ("fact_order_items",))
    two.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("b", 1, T1)], T1), "2")
    refresh_silver(two, ("fact_order_items",))
    assert sorted(map(tuple, one.read_silver("fact_order_items").collect())) == \
        sorted(map(tuple, two.read_silver("fact_order_items").collect()))


def test_an_empty_batch_replaces_its_partition(spark):
    wh = Warehouse.fresh(spark, "empty-batch")
    rows = silver.fact_payments(payments_frame(spark))
    assert wh.write_silver("fact_payments", rows, 0) == 1
    assert wh.write_silver("fact_payments", rows.limit(0), 0) == 0
    assert wh.read_silver("fact_payments").count() == 0


def test_a_stream_keeps_what_a_backfill_loaded(spark):
    wh = Warehouse.fresh(spark, "backfill-then-stream")
    silver_refresh.backfill_silver(wh, {"raw_payments": payments_frame(spark, "a")}, ("fact_payments",))
    wh.land_raw("raw_payments", payments_frame(spark, "b"), "next")
    silver_refresh.refresh_silver(wh, ("fact_payments",))
    assert sorted(r.order_id for r in wh.read_silver("fact_payments").collect()) == ["a", "b"]


def payments_frame(spark, order_id="a", load=T0, value="5.00"):
    return raw(spark, "raw_payments", [{"order_id": order_id, "payment_sequential": "1", "payment_type": "voucher",
                                        "payment_installments": "1", "payment_value": value}], load)


def _paid(wh):
    return sorted((r.order_id, r.payment_value) for r in wh.read_silver("fact_payments").collect())


def test_a_raw_batch_stored_again_replaces_its_rows(spark):
    wh = _wh(spark, "stored-again")
    wh.land_raw("raw_payments", payments_frame(spark, "a"), "1")
    refresh_silver(wh, ("fact_payments",))
    wh.land_raw("raw_payments", payments_frame(spark, "a", value="6.00"), "1")
    refresh_silver(wh, ("fact_payments",))
    assert _paid(wh) == [("a", 6.0)]


def test_a_load_in_two_pieces_is_kept_whole_and_replayed_once(spark):
    wh = _wh(spark, "pieces")
    for name in "ab":
        wh.land_raw("raw_payments", payments_frame(spark, name), name)
        refresh_silver(wh, ("fact_payments",))
    assert _paid(wh) == [("a", 5.0), ("b", 5.0)]
    replay_load(wh, T0, ("fact_payments",))
    assert _paid(wh) == [("a", 5.0), ("b", 5.0)]


def test_a_bad_load_is_set_aside_until_it_is_corrected(spark):
    wh = _wh(spark, "bad-load")
    wh.land_raw("raw_payments", payments_frame(spark, "bad", value="five"), "1")
    wh.land_raw("raw_payments", payments_frame(spark, "good", T1), "2")
    (record,) = refresh_silver(wh, ("fact_payments",))
    assert (record.state, record.rows_loaded) == ("FAILED", 1)
    assert record.error_message == "load 2023-01-02 02:00:00: cannot parse payment_value: five"
    wh.land_raw("raw_payments", payments_frame(spark, "later", T2), "3")
    (record,) = refresh_silver(wh, ("fact_payments",))
    assert record.state == "SUCCEEDED" and _paid(wh) == [("good", 5.0), ("later", 5.0)]
    wh.land_raw("raw_payments", payments_frame(spark, "bad"), "1")
    refresh_silver(wh, ("fact_payments",))
    assert _paid(wh) == [("bad", 5.0), ("good", 5.0), ("later", 5.0)]


def test_a_run_stopped_between_write_and_commit_is_repeated(spark):
    wh = _wh(spark, "stopped")
    wh.land_raw("raw_payments", payments_frame(spark), "1")

    def write_then_stop(batch, batch_id):
        silver_refresh.load_fact_batch(wh, "fact_payments", batch, batch_id)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        process_new_rows(wh.stream_raw("raw_payments"), wh.checkpoint("fact_payments"), write_then_stop)
    assert _paid(wh) == [("a", 5.0)]
    refresh_silver(wh, ("fact_payments",))
    assert _paid(wh) == [("a", 5.0)]


def _customer(name, city, load):
    return {"customer_id": name, "customer_unique_id": "u", "customer_zip_code_prefix": "00001",
            "customer_city": city, "customer_state": "s", "_load_ts": load}


def test_corrected_customer_loads_change_only_what_they_must(spark):
    wh = _wh(spark, "corrected-customers")
    rows = [_customer("A", "x", T0), _customer("A", "y", T1), _customer("A", "z", T2), _customer("B", "x", T0),
            _customer("C", "x", T1), _customer("D", "x", T0), _customer("D", "y", T2)]
    wh.land_raw("raw_customers", raw(spark, "raw_customers", rows, T0), "1")
    # The second load again: A had not moved, C is missing and E is new.
    corrected = raw(spark, "raw_customers", [_customer("A", "x", T1), _customer("E", "x", T1)], T1)
    changes = silver_refresh.replay_customer_loads(wh, corrected, "fixed").collect()
    assert sorted((r.customer_id, r.dw_start_ts, r.change, r.old_city, r.old_end_ts, r.new_city, r.new_end_ts) for r in changes) == [
        ("A", T0, "changed", "X", T1, "X", T2), ("A", T1, "removed", "Y", T2, None, None),
        ("C", T1, "removed", "X", None, None, None), ("E", T1, "added", None, None, "X", None)]
    assert silver_refresh.replay_customer_loads(wh, corrected, "fixed").count() == 0
    assert wh.read_silver("dim_customers").count() == 6


def test_a_stream_continues_backfilled_customer_histories(spark):
    wh = _wh(spark, "backfilled-customers")
    first = raw(spark, "raw_customers", [_customer("A", "x", T0), _customer("B", "x", T0)], T0)
    silver_refresh.backfill_silver(wh, {"raw_customers": first}, ("dim_customers",))
    wh.land_raw("raw_customers", raw(spark, "raw_customers", [_customer("A", "y", T1)], T1), "next")
    (record,) = refresh_silver(wh, ("dim_customers",))
    assert (record.state, record.rows_loaded, record.versions_closed) == ("SUCCEEDED", 1, 1)
    assert sorted((r.customer_id, r.city, r.is_current) for r in wh.read_silver("dim_customers").collect()) == [
        ("A", "X", False), ("A", "Y", True), ("B", "X", True)]


def test_rows_that_silver_drops_hold_their_load_back_too(spark):
    wh = _wh(spark, "bad-keyless-rows")
    wh.land_raw("raw_category_translation", raw(spark, "raw_category_translation", [], T0), "1")
    wh.land_raw("raw_products", raw(spark, "raw_products", [{"product_id": None, "product_weight_g": "heavy"}], T0), "1")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [{**_order("a", T0), "order_id": None,
                                                         "order_purchase_timestamp": "Null"}], T0), "1")
    assert [(r.state, r.rows_loaded) for r in refresh_silver(wh, ("fact_orders", "dim_products"))] == [("FAILED", 0)] * 2
    wh.land_raw("raw_products", raw(spark, "raw_products", [{"product_id": "p", "product_weight_g": "5"}], T1), "2")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("b", T1)], T1), "2")
    assert [(r.state, r.rows_loaded) for r in refresh_silver(wh, ("fact_orders", "dim_products"))] == [("SUCCEEDED", 1)] * 2


def test_revenue_versions_follow_orders_and_lines_in_any_order(spark):
    wh = _wh(spark, "revenue-versions")

    def versions():
        rows = sorted(streams.revenue_restatements(wh).collect(), key=lambda r: r.load_ts)
        return [(r.load_ts, r.version, r.total_orders, r.gross_revenue, r.revenue_change) for r in rows]

    wh.land_raw("raw_orders", raw(spark, "raw_orders", [_order("a", T0), _order("b", T0)], T0), "1")
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("a", 1, T0)], T0), "1")
    assert versions() == [(T0, 1, 1, 11.0, 11.0)]
    # Lines of two later loads; the later one is stored first.
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("b", 1, T2)], T2), "3")
    assert versions() == [(T0, 1, 1, 11.0, 11.0), (T2, 2, 2, 22.0, 11.0)]
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("a", 2, T1)], T1), "2")
    assert versions() == [(T0, 1, 1, 11.0, 11.0), (T1, 2, 1, 22.0, 11.0), (T2, 3, 2, 33.0, 11.0)]
    # A load stored again with other rows takes back what it had brought.
    wh.land_raw("raw_order_items", raw(spark, "raw_order_items", [_item("c", 1, T2)], T2), "3")
    assert versions() == versions() == [(T0, 1, 1, 11.0, 11.0), (T1, 2, 1, 22.0, 11.0)]
    # A day that loses all its orders has no versions any more.
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [], T0), "1")
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [{**_order("z", T0), "order_status": "shipped"}], T0), "1")
    assert versions() == []


def test_hourly_purchases_count_a_load_stored_again_once(spark):
    wh = _wh(spark, "hourly")

    def hours():
        return sorted((r.window_start.hour, r.orders, r.raw_rows) for r in streams.hourly_purchases(wh).collect())

    def at(order_id, hour):
        return {"order_id": order_id, "order_purchase_timestamp": f"2023-01-01 {hour:02}:30:00"}

    first = raw(spark, "raw_orders", [at("a", 9), at("a", 9), at(None, 9), at("b", 10)], T0)
    wh.land_raw("raw_orders", first, "1")
    assert hours() == [(9, 1, 3), (10, 1, 1)]
    wh.land_raw("raw_orders", first, "1")
    assert hours() == [(9, 1, 3), (10, 1, 1)]
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [at("a", 9), at("c", 9)], T1), "2")
    assert hours() == [(9, 2, 5), (10, 1, 1)]
    # Corrected: the order of 10 o'clock was bought at 11.
    wh.land_raw("raw_orders", raw(spark, "raw_orders", [at("a", 9), at("b", 11)], T0), "1")
    assert hours() == hours() == [(9, 2, 3), (11, 1, 1)]
