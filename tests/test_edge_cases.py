"""Hand-worked cases for the transforms, reports and helpers (all input is made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import rounded_ratio, seconds_between
from orderlake.operators import keep_first
from orderlake.plans import gold, silver
from tests.rows import T0, T1, T2, T3, raw


def _order(oid, status="delivered", delivered=None, estimated="2023-01-10 00:00:00",
           purchase="2023-01-01 10:00:00", customer="c1"):
    return {"order_id": oid, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": purchase, "order_approved_at": None,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimated}


def test_fact_orders_delay_and_late_flag(spark):
    rows = [
        _order("a", delivered="2023-01-10 12:00:00"),
        _order("b", delivered="2023-01-10 00:00:00"),
        _order("c", delivered="2023-01-08 12:00:00"),
        _order("d", delivered=None),
        _order("NULL"),
        _order("e", status=" Delivered\t"),
    ]
    got = {r.order_id: r for r in silver.fact_orders(raw(spark, "raw_orders", rows, T0)).collect()}
    assert set(got) == {"a", "b", "c", "d", "e"}
    assert (got["a"].delivery_delay_days, got["a"].is_late) == (0.5, True)
    assert (got["b"].delivery_delay_days, got["b"].is_late) == (0.0, False)
    assert (got["c"].delivery_delay_days, got["c"].is_late) == (-1.5, False)
    assert (got["d"].delivery_delay_days, got["d"].is_late) == (None, False)
    assert got["e"].order_status == "delivered\t"
    assert got["a"].dw_load_ts == T0


def test_fact_orders_fails_on_bad_time_text(spark):
    rows = [_order("a", purchase="junk")]
    with pytest.raises(Exception, match="cannot parse"):
        silver.fact_orders(raw(spark, "raw_orders", rows, T0)).collect()


def test_fact_order_items_price_filter_and_total(spark):
    rows = [
        {"order_id": "o", "order_item_id": "1", "price": "0", "freight_value": "1.00"},
        {"order_id": "o", "order_item_id": "2", "price": "-1.00", "freight_value": "1.00"},
        {"order_id": "o", "order_item_id": "3", "price": None, "freight_value": "1.00"},
        {"order_id": "o", "order_item_id": "4.0", "price": "10", "freight_value": "null"},
        {"order_id": "o", "order_item_id": "2.5", "price": "10.10", "freight_value": "0.20"},
    ]
    got = silver.fact_order_items(raw(spark, "raw_order_items", rows, T0)).orderBy("order_item_id").collect()
    assert [(r.order_item_id, r.price, r.total_value) for r in got] == [(3, 10.1, pytest.approx(10.3)), (4, 10.0, None)]


def test_fact_reviews_comment_flag_and_dedup(spark):
    rows = [
        {"review_id": "r1", "order_id": "o1", "review_score": "5", "review_comment_message": None},
        {"review_id": "r2", "order_id": "o1", "review_score": "4", "review_comment_message": "   "},
        {"review_id": "r3", "order_id": "o1", "review_score": "3", "review_comment_message": "ok"},
        {"review_id": "r4", "order_id": "o1", "review_score": "2", "review_comment_title": "title only"},
        {"review_id": "r5", "order_id": "o2", "review_score": "1"},
        {"review_id": "r5", "order_id": "o1", "review_score": "6"},
        {"review_id": "r5", "order_id": "o3", "review_score": "0", "_load_ts": T1},
        {"review_id": "", "order_id": "o9", "review_score": "1"},
    ]
    got = silver.fact_reviews(raw(spark, "raw_reviews", rows, T0)).collect()
    by = {(r.review_id, r.dw_load_ts): r for r in got}
    assert len(got) == 6
    assert [by[(k, T0)].has_comment for k in ("r1", "r2", "r3", "r4")] == [False, False, True, False]
    assert by[("r5", T0)].order_id == "o1" and by[("r5", T0)].review_score == 6
    assert by[("r5", T1)].order_id == "o3"


def _customers(spark, batches):
    rows = []
    for ts, cid, city, state, zip_code in batches:
        rows.append({"customer_id": cid, "customer_unique_id": "u-" + str(cid), "customer_zip_code_prefix": zip_code,
                     "customer_city": city, "customer_state": state, "_load_ts": ts})
    return silver.dim_customers(silver.clean_customers(raw(spark, "raw_customers", rows, T0)))


def test_customer_history_moves_and_returns(spark):
    dim = _customers(spark, [(T0, "A", "x", "s1", "00001"), (T1, "A", "y", "s1", "00001"),
                             (T2, "A", " Y ", "S1", "00002"), (T3, "A", "x", "s1", "00001")])
    got = [(r.city, r.is_current, r.dw_start_ts, r.dw_end_ts) for r in dim.orderBy("dw_start_ts").collect()]
    assert got == [("X", False, T0, T1), ("Y", False, T1, T3), ("X", True, T3, None)]


def test_customer_history_null_city_and_zip_only(spark):
    dim = _customers(spark, [(T0, "B", "x", "s", "00001"), (T1, "B", None, "s", "00001"),
                             (T0, "C", "x", "s", "00001"), (T1, "C", "x", "s", "99999"),
                             (T0, None, "x", "s", "00001"), (T1, None, "z", "s", "00001")])
    counts = {r["customer_id"]: r["count"] for r in dim.groupBy("customer_id").count().collect()}
    assert counts == {"B": 2, "C": 1, None: 2}


def test_dim_products_translation_and_volume(spark):
    products = raw(spark, "raw_products", [
        {"product_id": "p1", "product_category_name": "casa", "product_length_cm": "2",
         "product_height_cm": "3", "product_width_cm": "4", "product_weight_g": "100"},
        {"product_id": "p2", "product_category_name": "sem_nome", "product_length_cm": "2",
         "product_height_cm": "3", "product_width_cm": None},
        {"product_id": "p3", "product_category_name": "NULL"},
        {"product_id": "p4", "product_category_name": "dupla"},
    ], T0)
    translation = raw(spark, "raw_category_translation", [
        {"product_category_name": "casa", "product_category_name_english": "home"},
        {"product_category_name": "dupla", "product_category_name_english": "zeta"},
        {"product_category_name": "dupla", "product_category_name_english": "alpha"},
    ], T0)
    got = {r.product_id: r for r in silver.dim_products(products, translation).collect()}
    assert (got["p1"].category_name_en, got["p1"].volume_cm3) == ("home", 24.0)
    assert (got["p2"].category_name_en, got["p2"].volume_cm3) == ("sem_nome", None)
    assert (got["p3"].category_name_pt, got["p3"].category_name_en) == (None, None)
    assert got["p4"].category_name_en == "alpha"


def _facts(spark, orders, items, reviews=()):
    o = silver.fact_orders(raw(spark, "raw_orders", orders, T0))
    i = silver.fact_order_items(raw(spark, "raw_order_items", items, T0))
    r = silver.fact_reviews(raw(spark, "raw_reviews", list(reviews), T0)) if reviews else None
    return o, i, r


def test_daily_revenue_counts_lines(spark):
    o, i, _ = _facts(spark, [_order("late", delivered="2023-01-11 00:00:00"),
                             _order("ontime", delivered="2023-01-09 00:00:00", customer="c2")],
                     [{"order_id": "late", "order_item_id": "1", "price": "10", "freight_value": "0"},
                      {"order_id": "late", "order_item_id": "2", "price": "20", "freight_value": "0"},
                      {"order_id": "ontime", "order_item_id": "1", "price": "30", "freight_value": "0"}])
    r = gold.daily_revenue(o, i).collect()
    assert len(r) == 1
    assert (r[0].total_orders, r[0].unique_customers, r[0].gross_revenue, r[0].aov, r[0].late_delivery_pct) == \
        (2, 2, 60.0, 20.0, 66.67)


def test_product_performance_reviews_multiply(spark):
    o, i, r = _facts(spark, [_order("o1")], [{"order_id": "o1", "order_item_id": "1", "product_id": "p",
                                               "price": "10", "freight_value": "1"}],
                     [{"review_id": "r1", "order_id": "o1", "review_score": "5"},
                      {"review_id": "r2", "order_id": "o1", "review_score": "3"}])
    p = silver.dim_products(raw(spark, "raw_products", [{"product_id": "p"}], T0),
                            raw(spark, "raw_category_translation", [], T0))
    got = gold.product_performance(p, i, o, r).collect()[0]
    assert (got.total_orders, got.total_revenue, got.avg_price, got.avg_review_score, got.review_count) == \
        (1, 20.0, 10.0, 4.0, 2)
    none = gold.product_performance(p, i, o, r.filter(F.lit(False))).collect()[0]
    assert (none.avg_review_score, none.review_count) == (None, 0)


def test_customer_segments_first_rule_wins(spark):
    cases = [(90, 1, 500.0), (90, 1, 499.99), (180, 2, 10.0), (181, 2, 900.0), (365, 1, 10.0),
             (366, 9, 900.0), (None, 1, 10.0), (10, 1, None)]
    rfm = spark.createDataFrame([(f"c{i}", "x", "s", f, m, r) for i, (r, f, m) in enumerate(cases)],
                                "customer_id string, city string, state string, frequency bigint, "
                                "monetary double, recency_days bigint")
    got = {r.customer_id: r.segment for r in gold.customer_segments(rfm).collect()}
    assert [got[f"c{i}"] for i in range(len(cases))] == \
        ["Champions", "Recent", "Loyal", "At Risk", "At Risk", "Churned", "At Risk", "Recent"]


def test_payment_analysis_counts_order_under_each_type(spark):
    p = silver.fact_payments(raw(spark, "raw_payments", [
        {"order_id": "o", "payment_sequential": "1", "payment_type": "credit_card",
         "payment_installments": "3.0", "payment_value": "95.00"},
        {"order_id": "o", "payment_sequential": "2", "payment_type": "voucher",
         "payment_installments": "1", "payment_value": "5.00"},
    ], T0))
    got = {r.payment_type: r for r in gold.payment_analysis(p).collect()}
    assert got["credit_card"].order_count == 1 and got["voucher"].order_count == 1
    assert got["credit_card"].avg_installments == 3.0


def test_seller_performance_late_joined_rows(spark):
    o, i, r = _facts(spark, [_order("o1", delivered="2023-01-12 00:00:00")],
                     [{"order_id": "o1", "order_item_id": "1", "seller_id": "s", "price": "10", "freight_value": "0"},
                      {"order_id": "o1", "order_item_id": "2", "seller_id": "s", "price": "10", "freight_value": "0"}],
                     [{"review_id": "r1", "order_id": "o1", "review_score": "5"},
                      {"review_id": "r2", "order_id": "o1", "review_score": "1"}])
    sellers = raw(spark, "raw_sellers", [{"seller_id": "s", "seller_city": "a", "seller_state": "b"}], T0)
    got = gold.seller_performance(i, o, sellers, r).collect()[0]
    assert (got.orders_fulfilled, got.late_deliveries, got.total_revenue, got.avg_review) == (1, 4, 40.0, 3.0)


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (2, 3), (1, 8), (0, 5)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), 0, F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.67, 0.13, 0.0]


def test_seconds_between_ignores_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 1, 30), dt.datetime(2022, 3, 13, 3, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert float(df.select(seconds_between(F.col("a"), F.col("b"))).first()[0]) == 7200.0


def test_keep_first_is_deterministic_with_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "a", 2), ("k", "a", 1), (None, "z", 1), (None, "y", 2)],
                               "k string, a string, b int")
    got = sorted(keep_first(df, ["k"], ["a"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [(r.k, r.a, r.b) for r in got] == [("k", "a", 1), (None, "y", 2)]


def _lines(spark, file_name, text_lines):
    return spark.createDataFrame(
        [(file_name, i + 1, line, dt.datetime(2023, 1, 1)) for i, line in enumerate(text_lines)],
        "file_name string, line_no bigint, line string, arrived_ts timestamp_ntz")


def test_exact_median_odd_even_and_repeats(spark):
    from orderlake.plans.analytics import exact_median

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 1.0), ("b", 4.0), ("c", 5.0),
                                ("c", 5.0), ("c", 9.0), ("c", 1.0)], "g string, v double")
    got = {r.g: (r.rows, r.median, r.max) for r in exact_median(df, "g", "v").collect()}
    assert got == {"a": (3, 2.0, 3.0), "b": (2, 2.5, 4.0), "c": (4, 5.0, 9.0)}


def test_exact_median_with_a_coarse_sketch_and_a_large_group(spark):
    import random

    from orderlake.plans.analytics import exact_median

    rng = random.Random(7)
    values = [float(rng.randint(-50, 500)) for _ in range(3001)] + [1.5] * 999
    df = spark.createDataFrame([("big", v) for v in values] + [("one", 2.0)], "g string, v double")
    xs = sorted(values)
    expected = (xs[len(xs) // 2 - 1] + xs[len(xs) // 2]) / 2
    got = {r.g: (r.rows, r.median, r.max) for r in exact_median(df, "g", "v", accuracy=50).collect()}
    assert got == {"big": (4000, expected, max(values)), "one": (1, 2.0, 2.0)}


def test_numbers_are_decimal_text(spark):
    from orderlake.functions.parse import parse_double

    df = spark.createDataFrame([("2.5",), (None,)], "x string").select(parse_double(F.col("x")).alias("x"))
    assert [r.x for r in df.collect()] == [2.5, None]
    for text in ("NaN", "Infinity", "1d", "2.5f"):
        with pytest.raises(Exception, match="cannot parse"):
            spark.createDataFrame([(text,)], "x string").select(parse_double(F.col("x"))).collect()


def test_low_scores_are_one_and_two(spark):
    from orderlake.plans.analytics import review_score_by_lateness

    orders = spark.createDataFrame(
        [("o", "c", "delivered", T0, False, 1.0, T0)],
        "order_id string, customer_id string, order_status string, purchase_ts timestamp_ntz, is_late boolean, "
        "delivery_delay_days double, dw_load_ts timestamp_ntz")
    reviews = spark.createDataFrame([(f"r{s}", "o", s, T0) for s in (0, 1, 2, 5)],
                                    "review_id string, order_id string, review_score long, dw_load_ts timestamp_ntz")
    assert [tuple(r) for r in review_score_by_lateness(orders, reviews).collect()] == [("on_time", 4, 2.0, 50.0)]


def test_segment_migration_counts_late_rows_from_the_next_month_on(spark):
    from orderlake.plans.history_reports import segment_migration

    feb = dt.datetime(2023, 2, 1)  # exactly at the snapshot: counts from March on
    orders = silver.fact_orders(raw(spark, "raw_orders", [
        _order("a"), {**_order("b"), "_load_ts": feb}, {**_order("x", customer="c2"), "_load_ts": feb}], T0))
    items = silver.fact_order_items(raw(spark, "raw_order_items", [
        {"order_id": o, "order_item_id": "1", "price": "300.00", "freight_value": "0.00"} for o in ("a", "b", "x")], T0))
    customers = silver.clean_customers(raw(spark, "raw_customers", [
        {"customer_id": "c1", "customer_city": "x"}, {"customer_id": "c1", "customer_city": "y", "_load_ts": feb},
        {"customer_id": "c2", "_load_ts": dt.datetime(2023, 3, 5)}], T0))
    got = segment_migration(orders, items, customers, dt.date(2023, 2, 1), dt.date(2023, 5, 1)).collect()
    assert sorted((r.month.month, r.from_segment or "", r.to_segment, r.customers) for r in got) == [
        (2, "", "Recent", 1), (3, "Recent", "Champions", 1), (4, "", "Recent", 1), (4, "Champions", "Champions", 1),
        (5, "Champions", "Loyal", 1), (5, "Recent", "At Risk", 1)]
