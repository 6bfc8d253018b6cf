"""Laws of the customer history, checked on generated batches (all input is made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import ntz_literal
from orderlake.plans import silver
from orderlake.plans.history_reports import history_integrity
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.silver_refresh import load_customer_batch
from tests.rows import raw

BASE = dt.datetime(2023, 1, 1, 2, 0)

batch_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["x", "y", None]),
              st.sampled_from(["s", "t"]), st.sampled_from(["00001", "00002"])),
    min_size=1, max_size=5)
batches = st.lists(batch_rows, min_size=1, max_size=4)


def _raw(spark, batch_list):
    rows = []
    for day, rows_of_day in enumerate(batch_list):
        for cid, city, state, zip_code in rows_of_day:
            rows.append({"customer_id": cid, "customer_unique_id": "u", "customer_zip_code_prefix": zip_code,
                         "customer_city": city, "customer_state": state,
                         "_load_ts": BASE + dt.timedelta(days=day)})
    return raw(spark, "raw_customers", rows, BASE)


def _history(dim):
    rows = [tuple(r) for r in dim.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches, st.randoms(use_true_random=False))
def test_loads_in_any_order_again_and_corrected_equal_a_full_rebuild(spark, batch_list, draw):
    days = [_raw(spark, [[]] * i + [rows]) for i, rows in enumerate(batch_list)]
    full = silver.dim_customers(silver.clean_customers(_raw(spark, batch_list)))
    assert history_integrity(full).count() == 0

    wh = Warehouse.fresh(spark, "prop")
    order = draw.sample(range(len(days)), len(days))
    # Each load comes once, some first with other rows; then one comes again unchanged.
    wrong = draw.choice(order)
    for batch_id, day in enumerate([wrong, *order, draw.choice(order)]):
        rows = _raw(spark, [[]] * day + [[("A", "z", "s", "1"), ("C", "z", "s", "1")]]) if batch_id == 0 else days[day]
        wh.land_raw("raw_customers", rows, f"day-{day}")
        load_customer_batch(wh, wh.read_raw("raw_customers").filter(F.col("_load_ts") == ntz_literal(BASE + dt.timedelta(days=day))),
                            batch_id)
    assert _history(wh.read_dim_customers()) == _history(full)


def test_reports_do_not_depend_on_partitioning(spark):
    from orderlake import jobs
    from orderlake.plans import gold
    from tests.conftest import data_dir, rows_of

    s = jobs.Silver(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(rows_of(gold.daily_revenue(s.fact_orders.repartition(int(n)), s.fact_order_items))),
                sorted(rows_of(gold.seller_performance(s.fact_order_items, s.fact_orders, s.raw.sellers,
                                                       s.fact_reviews.repartition(int(n))))),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
