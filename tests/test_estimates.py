"""Estimates checked against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from orderlake import jobs
from orderlake.plans.reference_sql import reference_sql
from tests.conftest import data_dir


def _duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def test_daily_unique_buyers_within_five_percent_and_exact_when_small(spark):
    folder = data_dir("sf0.01")
    exact_sql = ("WITH fact_orders AS (" + reference_sql("fact_orders") + ") "
                 "SELECT CAST(purchase_ts AS DATE), count(DISTINCT customer_id) FROM fact_orders "
                 "WHERE order_status = 'delivered' AND purchase_ts IS NOT NULL GROUP BY 1")
    exact = dict(_duck(folder).execute(exact_sql).fetchall())
    got = {r.order_date: r.estimated_buyers for r in jobs.approx_daily_unique_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 10:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_delay_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = _duck(folder).execute(reference_sql("delay_values_by_state")).fetchall()
    values = {state: delays for state, _, delays in rows}
    got = {r.state: r for r in jobs.approx_delay_quantiles_by_state(spark, folder).collect()}
    assert set(got) == set(values)
    for state, xs in values.items():
        n = len(xs)
        assert got[state].orders == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_sellers_thresholds(spark):
    folder = data_dir("sf0.01")
    rows = _duck(folder).execute(
        "SELECT seller_id, 100.0 * count(*) / (SELECT count(*) FROM raw_order_items) "
        "FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY 1").fetchall()
    share = dict(rows)
    got = {r.seller_id: r.share_pct for r in jobs.approx_heavy_sellers(spark, folder).collect()}
    assert {s for s, p in share.items() if p >= 1.0} <= set(got)
    assert all(share[s] >= 0.5 for s in got)
    assert all(abs(got[s] - share[s]) <= 0.05 * share[s] for s in got)


def test_end_to_end_counts_and_rerun(spark):
    folder = data_dir("sf0.001")
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.end_to_end_refresh(spark, folder).collect()}
    con = _duck(folder)
    accepted = dict(con.execute(
        "SELECT feed, count(*) FILTER (WHERE NOT rejected) FROM (" + reference_sql("ingest_landing_files")
        + ") GROUP BY 1").fetchall())
    for feed, table in (("orders", "raw_orders"), ("payments", "raw_payments"), ("reviews", "raw_reviews")):
        given = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert counts[("raw", table)] == given + accepted.get(feed, 0)
    assert len(counts) == 19
    assert counts[("silver", "fact_orders")] >= con.execute(
        "SELECT count(*) FROM (" + reference_sql("fact_orders") + ")").fetchone()[0]
