"""Job entry points: each takes a session and a folder of raw tables.

A job reads the raw tables it needs, runs the DataFrame programs of
:mod:`orderlake.plans` and, where the job's purpose is to keep a table,
stores it in a fresh warehouse folder under the session's shared
``spark.checkpoint.dir`` and returns the stored copy.  Jobs that only report
return the lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import ntz_literal
from orderlake.plans import analytics, approx, audit, gold, history_reports, silver
from orderlake.plans.snapshots import newest_products
from orderlake.sources import landing, layers
from orderlake.sources.feeds import COUNTED_RAW_TABLES, RAW_COLUMNS
from orderlake.sources.raw import RawTables
from orderlake.sources.storage import new_warehouse, store_and_reload, table_path
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import daily_run, landing_ingest, report_refresh, silver_refresh, streams

# Reports are computed as of this date unless a caller passes another.
DEFAULT_AS_OF = dt.date(2023, 7, 1)


class Silver:
    """Silver tables computed over every row of a folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.raw = RawTables(spark, tables_dir)

    @property
    def fact_orders(self) -> DataFrame:
        return silver.fact_orders(self.raw.orders)

    @property
    def fact_order_items(self) -> DataFrame:
        return silver.fact_order_items(self.raw.order_items)

    @property
    def fact_payments(self) -> DataFrame:
        return silver.fact_payments(self.raw.payments)

    @property
    def fact_reviews(self) -> DataFrame:
        return silver.fact_reviews(self.raw.reviews)

    @property
    def clean_customers(self) -> DataFrame:
        return silver.clean_customers(self.raw.customers)

    @property
    def dim_customers(self) -> DataFrame:
        return silver.dim_customers(self.clean_customers)

    @property
    def dim_products(self) -> DataFrame:
        return silver.dim_products(self.raw.products, self.raw.category_translation)


def _store(spark: SparkSession, purpose: str, layer: str, name: str, df: DataFrame,
           mode: str = "overwrite") -> DataFrame:
    wh = new_warehouse(spark, purpose)
    return store_and_reload(df, table_path(wh, layer, name), mode)


# --- silver -----------------------------------------------------------------

def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw order row and append it to the stored fact_orders table."""
    return _store(spark, "fact_orders", "silver", "fact_orders", Silver(spark, tables_dir).fact_orders, "append")


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw order line and append it to the stored fact_order_items table."""
    return _store(spark, "fact_order_items", "silver", "fact_order_items",
                  Silver(spark, tables_dir).fact_order_items, "append")


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw payment and append it to the stored fact_payments table."""
    return _store(spark, "fact_payments", "silver", "fact_payments",
                  Silver(spark, tables_dir).fact_payments, "append")


def fact_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type raw reviews, one per review id and batch, and append them to fact_reviews."""
    return _store(spark, "fact_reviews", "silver", "fact_reviews",
                  Silver(spark, tables_dir).fact_reviews, "append")


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised customer rows, one per customer id and load batch."""
    return Silver(spark, tables_dir).clean_customers


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer location history over all batches, stored as the dimension."""
    return _store(spark, "dim_customers", "silver", "dim_customers", Silver(spark, tables_dir).dim_customers)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension rows, one per product id and batch, appended to dim_products."""
    return _store(spark, "dim_products", "silver", "dim_products",
                  Silver(spark, tables_dir).dim_products, "append")


# --- gold -------------------------------------------------------------------

def _rfm(s: Silver, as_of: dt.date) -> DataFrame:
    return gold.customer_rfm(s.fact_orders, s.fact_order_items, s.dim_customers, as_of)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivered revenue report, stored as rpt_daily_revenue."""
    s = Silver(spark, tables_dir)
    return _store(spark, "daily_revenue", "gold", "rpt_daily_revenue",
                  gold.daily_revenue(s.fact_orders, s.fact_order_items))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product delivered revenue and reviews, stored as rpt_product_performance."""
    s = Silver(spark, tables_dir)
    return _store(spark, "product_performance", "gold", "rpt_product_performance",
                  gold.product_performance(s.dim_products, s.fact_order_items, s.fact_orders, s.fact_reviews))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per current customer location."""
    return _rfm(Silver(spark, tables_dir), DEFAULT_AS_OF)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM segments per customer, stored as rpt_customer_segments."""
    return _store(spark, "customer_segments", "gold", "rpt_customer_segments",
                  gold.customer_segments(_rfm(Silver(spark, tables_dir), DEFAULT_AS_OF)))


def payment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method breakdown, stored as rpt_payment_analysis."""
    return _store(spark, "payment_analysis", "gold", "rpt_payment_analysis",
                  gold.payment_analysis(Silver(spark, tables_dir).fact_payments))


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller revenue, reviews and late rows, stored as rpt_seller_performance."""
    s = Silver(spark, tables_dir)
    return _store(spark, "seller_performance", "gold", "rpt_seller_performance",
                  gold.seller_performance(s.fact_order_items, s.fact_orders, s.raw.sellers, s.fact_reviews))


def sorted_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four sorted reports as numbered lists of item and amount, best first or by day."""
    s = Silver(spark, tables_dir)
    reports = {
        "rpt_daily_revenue": gold.daily_revenue(s.fact_orders, s.fact_order_items),
        "rpt_product_performance": gold.product_performance(s.dim_products, s.fact_order_items, s.fact_orders,
                                                            s.fact_reviews),
        "rpt_payment_analysis": gold.payment_analysis(s.fact_payments),
        "rpt_seller_performance": gold.seller_performance(s.fact_order_items, s.fact_orders, s.raw.sellers,
                                                          s.fact_reviews),
    }
    path = table_path(new_warehouse(spark, "sorted_reports"), "gold", "display_rows")
    for name, df in reports.items():
        places = store_and_reload(gold.display_rows(name, df), path, "append")
    return gold.with_positions(places)


def report_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and sellers whose reported revenue is off because repeated rows or reviews multiply their lines."""
    s = Silver(spark, tables_dir)
    products = gold.product_performance(s.dim_products, s.fact_order_items, s.fact_orders, s.fact_reviews)
    sellers = gold.seller_performance(s.fact_order_items, s.fact_orders, s.raw.sellers, s.fact_reviews)
    return analytics.report_inflation(products, sellers, s.fact_orders, s.fact_order_items)


def dim_products_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product id, from its newest load: the lookup that never multiplies order lines."""
    return newest_products(Silver(spark, tables_dir).dim_products)


# --- audits -----------------------------------------------------------------

def silver_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and loads that each silver table's task has not consumed yet."""
    raw = RawTables(spark, tables_dir)
    feeds = {feed: raw.table(feed) for _, feed in audit.SILVER_TASKS.values()}
    return audit.silver_backlog(raw.table("task_runs"), feeds)


def bronze_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the seven raw feed tables, largest first."""
    raw = RawTables(spark, tables_dir)
    return audit.row_counts({name: raw.table(name) for name in COUNTED_RAW_TABLES})


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that break the declared primary keys of the silver tables."""
    s = Silver(spark, tables_dir)
    return audit.duplicate_keys({
        "fact_orders": (s.fact_orders, "order_id"),
        "fact_reviews": (s.fact_reviews, "review_id"),
        "dim_products": (s.dim_products, "product_id"),
    })


def _task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RawTables(spark, tables_dir).table("task_runs")


def run_history_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task runs of the 24 hours before the last scheduled run plus one hour, newest first."""
    runs = _task_runs(spark, tables_dir)
    latest = runs.agg(F.max("scheduled_time")).first()[0]
    if latest is None:
        return runs.filter(F.lit(False))
    return audit.run_history(runs, latest + dt.timedelta(hours=1))


def task_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver task: runs, failures, skips, rows loaded, latest error and mean duration."""
    return audit.task_failure_summary(_task_runs(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and null tokens in every text column of the eight raw tables."""
    raw = RawTables(spark, tables_dir)
    return audit.null_profile({name: raw.table(name) for name in RAW_COLUMNS})


def raw_value_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse failures per raw column that silver casts."""
    raw = RawTables(spark, tables_dir)
    return audit.value_validation({name: raw.table(name) for name in audit.CAST_CHECKS})


def silver_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows kept by or dropped from each fact table, by reason."""
    raw = RawTables(spark, tables_dir)
    return audit.silver_drop_report(raw.orders, raw.order_items, raw.payments, raw.reviews)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order has not arrived."""
    s = Silver(spark, tables_dir)
    return history_reports.orphan_order_lines(s.fact_order_items, s.fact_orders)


def late_arrivals_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, raw order rows and those describing purchases older than the day before."""
    return history_reports.late_arrivals_by_load_day(RawTables(spark, tables_dir).orders)


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current location."""
    return history_reports.current_customers(Silver(spark, tables_dir).dim_customers)


def customer_location_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's recorded location at 2022-07-01 00:00."""
    return history_reports.customer_location_as_of(Silver(spark, tables_dir).dim_customers,
                                                   dt.datetime(2022, 7, 1))


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose recorded location changed."""
    return history_reports.customer_moves(Silver(spark, tables_dir).dim_customers)


def dim_customers_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken invariants of the customer history; empty when the history is sound."""
    return history_reports.history_integrity(Silver(spark, tables_dir).dim_customers)


def category_translation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product categories without an English translation."""
    raw = RawTables(spark, tables_dir)
    return history_reports.category_translation_gaps(raw.products, raw.category_translation)


def order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders loaded more than once, with first and latest status."""
    return history_reports.order_status_changes(Silver(spark, tables_dir).fact_orders)


def raw_seller_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller ids sent more than once in the raw seller feed."""
    return history_reports.raw_seller_duplicates(RawTables(spark, tables_dir).sellers)


def latest_raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw product row per id, from its newest load."""
    return history_reports.latest_raw_products(RawTables(spark, tables_dir).products)


# --- analyses ---------------------------------------------------------------

def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue, orders and lines per month and English category."""
    s = Silver(spark, tables_dir)
    return analytics.monthly_revenue_by_category(s.fact_orders, s.fact_order_items, s.dim_products)


def revenue_by_customer_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue, orders and buyers per current customer state."""
    s = Silver(spark, tables_dir)
    return analytics.revenue_by_customer_state(s.fact_orders, s.fact_order_items, s.dim_customers)


def delivery_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery punctuality per customer state."""
    s = Silver(spark, tables_dir)
    return analytics.delivery_delay_by_state(s.fact_orders, s.dim_customers)


def seller_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, delivered orders with a known delay and the late share."""
    s = Silver(spark, tables_dir)
    return analytics.seller_late_rate(s.fact_orders, s.fact_order_items)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by delivered revenue per English category."""
    s = Silver(spark, tables_dir)
    return analytics.top_products_per_category(s.fact_orders, s.fact_order_items, s.dim_products)


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their lines."""
    s = Silver(spark, tables_dir)
    return analytics.payment_reconciliation(s.fact_order_items, s.fact_payments)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts, orders and purchase span per person."""
    s = Silver(spark, tables_dir)
    return analytics.repeat_buyers(s.fact_orders, s.dim_customers)


def cohort_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their buyers in later months."""
    s = Silver(spark, tables_dir)
    return analytics.cohort_retention_monthly(s.fact_orders, s.dim_customers)


def order_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per purchase day and status."""
    return analytics.order_status_daily(Silver(spark, tables_dir).fact_orders)


def approval_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and largest approval lag per purchase day."""
    return analytics.approval_lag_daily(Silver(spark, tables_dir).fact_orders)


def review_score_by_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review scores of late, on-time and unknown deliveries."""
    s = Silver(spark, tables_dir)
    return analytics.review_score_by_lateness(s.fact_orders, s.fact_reviews)


def seller_customer_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revenue from seller states to customer states."""
    s = Silver(spark, tables_dir)
    return analytics.seller_customer_state_flows(s.fact_orders, s.fact_order_items, s.dim_customers,
                                                 s.raw.sellers)


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per type and instalment count."""
    return analytics.installment_profile(Silver(spark, tables_dir).fact_payments)


def freight_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight as a share of price per English category."""
    s = Silver(spark, tables_dir)
    return analytics.freight_share_by_category(s.fact_order_items, s.dim_products)


def order_lines_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat, stored table of order lines with everything reporting tools ask about them."""
    s = Silver(spark, tables_dir)
    return _store(spark, "order_lines_wide", "gold", "order_lines_wide", analytics.order_lines_wide(
        s.fact_orders, s.fact_order_items, s.dim_products, s.dim_customers, s.fact_reviews, s.raw.sellers))


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller, whether late deliveries began with a late hand-over to the carrier or on the carrier's way."""
    raw = RawTables(spark, tables_dir)
    return analytics.late_delivery_causes(silver.fact_orders(raw.orders, "order_delivered_carrier_date"),
                                          silver.fact_order_items(raw.order_items, "shipping_limit_date"))


def segment_migration_monthly(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2021, 2, 1),
                              last: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers per month and pair of segments, with the segment report as it stood at each month's start."""
    s = Silver(spark, tables_dir)
    return history_reports.segment_migration(s.fact_orders, s.fact_order_items, s.clean_customers, first, last)


def approx_daily_unique_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per purchase day of delivered orders."""
    return approx.approx_daily_unique_buyers(Silver(spark, tables_dir).fact_orders)


def approx_delay_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile delivery delay per customer state."""
    s = Silver(spark, tables_dir)
    return approx.approx_delay_quantiles_by_state(s.fact_orders, s.dim_customers)


def approx_heavy_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers carrying a large share of raw order lines."""
    return approx.approx_heavy_sellers(RawTables(spark, tables_dir).order_items)


# --- landing ----------------------------------------------------------------

def _landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RawTables(spark, tables_dir).table("landing_lines")


def list_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files waiting in the landing area with size, line count and arrival time."""
    return landing.list_files(_landing_lines(spark, tables_dir))


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landing file's header names its feed's columns in order."""
    return landing.header_check(_landing_lines(spark, tables_dir))


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landing records, stored in a quarantine table the raw readers do not see."""
    records = landing.landing_records(_landing_lines(spark, tables_dir), new_warehouse(spark, "landing_files"))
    return _store(spark, "landing_rejects", "_quarantine", "landing_rejects", landing.rejected_records(records))


# --- incremental runs and streams --------------------------------------------

# Load time given to landing records appended by the daily run.
LANDING_LOAD_TS = dt.datetime(2023, 12, 1, 2, 0, 0)


def _warehouse_with(spark: SparkSession, tables_dir: str, purpose: str, tables=tuple(RAW_COLUMNS)) -> Warehouse:
    wh = Warehouse.fresh(spark, purpose)
    wh.land_tables(tables_dir, tables)
    return wh


def refresh_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First daily silver run over the raw tables: one run record per silver table."""
    # Silver reads six feeds and the category translation; sellers feed only the reports.
    needed = tuple(t for t in RAW_COLUMNS if t != "raw_sellers")
    wh = _warehouse_with(spark, tables_dir, "refresh_silver", needed)
    return silver_refresh.run_records_frame(wh, silver_refresh.refresh_silver(wh))


def _land_wave(wh: Warehouse, raw: RawTables, tables: Iterable[str], arrived: Column, wave: int) -> None:
    for table in tables:
        wh.land_raw(table, raw.table(table).filter(arrived), f"wave-{wave}")


def refresh_silver_two_waves(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Two daily silver runs on one warehouse, for the loads before ``cut`` and all others: what each run added."""
    wh, raw = Warehouse.fresh(spark, "two_waves"), RawTables(spark, tables_dir)
    wh.land_raw("raw_category_translation", raw.table("raw_category_translation"), "initial")
    before = F.col("_load_ts") < ntz_literal(cut)
    rows = []
    for run, arrived in enumerate((before, ~before), 1):
        _land_wave(wh, raw, silver_refresh.SOURCES.values(), arrived, run)
        rows += [(run, r.table, r.rows_loaded or 0, r.versions_closed, wh.read_silver(r.table).count())
                 for r in silver_refresh.refresh_silver(wh)]
    return spark.createDataFrame(rows, "run int, name string, rows_added bigint, versions_closed bigint, total_rows bigint")


def refresh_gold_changes(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2023, 6, 1)) -> DataFrame:
    """Report rows that the loads from ``cut`` on add, remove or change, in reports that stood on all earlier loads."""
    wh, raw = Warehouse.fresh(spark, "gold_changes"), RawTables(spark, tables_dir)
    wh.land_raw("raw_category_translation", raw.table("raw_category_translation"), "initial")
    before = F.coalesce(F.col("_load_ts") < ntz_literal(cut), F.lit(False))
    for wave, arrived in enumerate((before, ~before), 1):
        _land_wave(wh, raw, (*silver_refresh.SOURCES.values(), "raw_sellers"), arrived, wave)
        silver_refresh.refresh_silver(wh)
        changes = report_refresh.refresh_changed_reports(wh, DEFAULT_AS_OF)
    return changes


def silver_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each raw load brought to its silver table, after the newest load of every feed was stored a second time."""
    wh = _warehouse_with(spark, tables_dir, "load_ledger", tuple(t for t in RAW_COLUMNS if t != "raw_sellers"))
    landing_ingest.land_lines(wh, _landing_lines(spark, tables_dir))
    landing_ingest.ingest_new_files(wh, LANDING_LOAD_TS)
    silver_refresh.refresh_silver(wh)
    for table in silver_refresh.SOURCES.values():
        rows = wh.read_raw(table)
        newest = rows.agg(F.max("_load_ts")).first()[0]
        if newest is not None:
            wh.replace_loads(table, rows.filter(F.col("_load_ts") == ntz_literal(newest)), "again")
    silver_refresh.refresh_silver(wh)
    return silver_refresh.load_ledger(wh)


def customer_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the customer history that change when whole loads are sent again corrected."""
    wh = _warehouse_with(spark, tables_dir, "customer_replay", ("raw_customers",))
    return silver_refresh.replay_customer_loads(wh, spark.read.parquet(f"{tables_dir}/raw_customers_resent.parquet"), "resent")


def incremental_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_orders kept by consuming raw orders as a stream; a second run adds nothing."""
    wh = _warehouse_with(spark, tables_dir, "incremental_fact_orders", ("raw_orders",))
    silver_refresh.refresh_silver(wh, ("fact_orders",))
    silver_refresh.refresh_silver(wh, ("fact_orders",))
    return wh.read_silver("fact_orders")


def replay_silver_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the latest raw-orders load batch in the four fact tables, twice, without copies."""
    facts = ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews")
    wh = _warehouse_with(spark, tables_dir, "replay_silver_batch",
                         tuple(silver_refresh.SOURCES[t] for t in facts))
    silver_refresh.refresh_silver(wh, facts)
    batch = wh.read_raw("raw_orders").agg(F.max("_load_ts")).first()[0]
    if batch is not None:
        silver_refresh.replay_load(wh, batch, facts)
        silver_refresh.replay_load(wh, batch, facts)
    at = ntz_literal(batch) if batch is not None else F.lit(None).cast("timestamp_ntz")
    return audit.row_counts({t: wh.read_silver(t).filter(F.col("dw_load_ts") == at) for t in facts}).select(
        "table_name", "row_count")


def refresh_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from the raw tables, then the five reports stored; their row counts."""
    wh = Warehouse.fresh(spark, "refresh_gold")
    raw = RawTables(spark, tables_dir)
    silver_refresh.backfill_silver(wh, {t: raw.table(t) for t in RAW_COLUMNS})
    return report_refresh.refresh_gold(wh, DEFAULT_AS_OF, raw.sellers)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over the landing files; row counts of every raw, silver and report table.

    The raw tables as given are the warehouse before the run, with silver
    already consumed from them; the run then loads the landing files as one
    new batch, brings silver up to date and rebuilds the reports.  A silver
    table whose new batch fails keeps what it had.
    """
    wh = _warehouse_with(spark, tables_dir, "end_to_end_refresh")
    silver_refresh.refresh_silver(wh)
    landing_ingest.land_lines(wh, RawTables(spark, tables_dir).table("landing_lines"))
    return daily_run.daily_run(wh, LANDING_LOAD_TS, DEFAULT_AS_OF)


def release_held_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the daily run: rows that held their loads back are quarantined, the rest of those loads goes to silver and the reports."""
    wh = _warehouse_with(spark, tables_dir, "release_held_loads")
    landing_ingest.land_lines(wh, _landing_lines(spark, tables_dir))
    daily_run.daily_run(wh, LANDING_LOAD_TS, DEFAULT_AS_OF)
    released = silver_refresh.release_held_loads(wh)
    report_refresh.refresh_changed_reports(wh, DEFAULT_AS_OF)
    return released


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landing file; accepted records go to raw tables, rejects to quarantine."""
    wh = Warehouse.fresh(spark, "ingest_landing_files")
    lines = _landing_lines(spark, tables_dir)
    landing_ingest.land_lines(wh, lines)
    landing_ingest.ingest_new_files(wh, LANDING_LOAD_TS)
    return landing.data_records(landing.landing_records(lines, f"{wh.root}/_landing_records"))


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that may be delivered more than once, loaded from the first delivery with a right header; one row per name."""
    wh = Warehouse.fresh(spark, "delivered_files")
    landing_ingest.land_lines(wh, spark.read.parquet(f"{tables_dir}/landing_deliveries.parquet"))
    landing_ingest.ingest_new_files(wh, LANDING_LOAD_TS)
    return landing_ingest.read_log(wh)


def ingest_new_files_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each landing file once across runs; accepted and rejected records per file."""
    wh = Warehouse.fresh(spark, "ingest_new_files")
    landing_ingest.land_lines(wh, _landing_lines(spark, tables_dir))
    landing_ingest.ingest_new_files(wh, LANDING_LOAD_TS)
    landing_ingest.ingest_new_files(wh, LANDING_LOAD_TS)
    return landing_ingest.read_log(wh).select("file_name", "feed", "records_loaded", "records_rejected")


def stream_hourly_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and raw rows per purchase hour, kept up to date from the raw order stream."""
    return streams.hourly_purchases(_warehouse_with(spark, tables_dir, "stream_hourly", ("raw_orders",)))


def stream_late_delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per order the first time the order stream shows it delivered late."""
    return streams.late_delivery_alerts(_warehouse_with(spark, tables_dir, "stream_alerts", ("raw_orders",)))


def stream_review_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of every review id across the review stream."""
    return streams.review_first_arrivals(_warehouse_with(spark, tables_dir, "stream_reviews", ("raw_reviews",)))


def stream_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running payment totals per load day and payment type."""
    return streams.payment_totals(_warehouse_with(spark, tables_dir, "stream_payments", ("raw_payments",)))


def stream_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's revenue was restated by later loads of orders and lines."""
    return streams.revenue_restatements(
        _warehouse_with(spark, tables_dir, "stream_revenue", ("raw_orders", "raw_order_items")))


def stream_customer_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of customer location versions: new customers and moves."""
    return streams.customer_change_feed(
        _warehouse_with(spark, tables_dir, "stream_customers", ("raw_customers",)))


def _declared(spark: SparkSession, purpose: str) -> tuple[Warehouse, str, DataFrame]:
    """A fresh warehouse, its namespace in the catalog and the tables declared there."""
    wh = Warehouse.fresh(spark, purpose)
    namespace = "orderlake_" + wh.root.rsplit("-", 1)[-1]
    return wh, namespace, layers.declare_layers(spark, wh, namespace)


def declare_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the layer namespaces and tables, land the raw tables, and count each table."""
    wh, namespace, declared = _declared(spark, "layers")
    wh.land_tables(tables_dir)
    layers.publish_tables(spark, wh, namespace)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(location).alias("location"), "row_count")
        for layer, name, location in declared.collect()]
    return reduce(DataFrame.unionByName, counts)


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data dictionary of a refreshed warehouse: every column that SQL users find, its type and how often it is filled."""
    wh, namespace, _ = _declared(spark, "catalog")
    wh.land_tables(tables_dir)
    silver_refresh.refresh_silver(wh)
    report_refresh.refresh_gold(wh, DEFAULT_AS_OF)
    layers.publish_tables(spark, wh, namespace)
    return layers.data_dictionary(spark, namespace)


def raw_load_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact repeats each raw feed table received per load day."""
    raw = RawTables(spark, tables_dir)
    return audit.load_volume_daily({name: raw.table(name) for name in COUNTED_RAW_TABLES})
