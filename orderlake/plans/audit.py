"""Load checks and data-quality audits over raw, silver and report tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    NULL_TOKENS,
    epoch_micros,
    is_valid_double,
    is_valid_long,
    is_valid_ts,
    nullify,
    ntz_literal,
    rounded_ratio,
    seconds_between,
)
from orderlake.operators import duplicate_key_values
from orderlake.plans.silver import typed_reviews


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, every row counted.

    Unsorted; the load check reads it largest first (``row_count`` descending).
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row of each table, for declared primary keys."""
    parts = [duplicate_key_values(df, key).select(F.lit(name).alias("table_name"),
                                                  F.col("key_value").cast("string"), "row_count")
             for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_history(runs: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """Runs scheduled in the ``hours`` before ``now`` (later ones too); read newest first."""
    since = ntz_literal(now - dt.timedelta(hours=hours))
    return (runs.filter(F.col("scheduled_time") >= since)
            .select("run_id", "name", "state", "scheduled_time", "completed_time", "error_message", "rows_loaded"))


def task_failure_summary(runs: DataFrame) -> DataFrame:
    """Per task: runs, failures, skips, rows loaded, latest failure and mean duration."""
    failed = F.col("state") == "FAILED"
    latest_failure = F.min(F.when(failed, F.struct(
        (-epoch_micros(F.col("scheduled_time"))).alias("t"),
        F.col("error_message").isNull().alias("n"),
        F.col("error_message").alias("e"),
        F.col("scheduled_time").alias("ts"),
    )))
    seconds = seconds_between(F.col("scheduled_time"), F.col("completed_time")).cast("double")
    agg = runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("state") == "SKIPPED").alias("skipped"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        latest_failure.alias("lf"),
        F.avg(seconds).alias("mean_seconds"),
    )
    return agg.select("name", "runs", "failed", "skipped", "rows_loaded",
                      F.col("lf.ts").alias("last_failure_time"), F.col("lf.e").alias("last_error"),
                      "mean_seconds")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw text column: rows, true NULLs, null tokens and the missing share."""
    parts = []
    for name, df in tables.items():
        cols = [c for c, t in df.dtypes if t == "string"]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            aggs.append(F.count_if(F.col(c).isin(*NULL_TOKENS)).alias(f"t_{c}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `n_{c}`, `t_{c}`" for c in cols)
        long = wide.selectExpr("_rows AS row_count", f"stack({len(cols)}, {stack}) AS (column_name, nulls, tokens)")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "row_count", "nulls", "tokens"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", rounded_ratio((F.col("nulls") + F.col("tokens")) * 100, 0, F.col("row_count"), 2)
                      .alias("missing_pct"))


# Columns that silver casts, with the type each must parse as.
CAST_CHECKS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_orders": (("order_purchase_timestamp", "ts"), ("order_approved_at", "ts"),
                   ("order_delivered_customer_date", "ts"), ("order_estimated_delivery_date", "ts")),
    "raw_order_items": (("order_item_id", "long"), ("price", "double"), ("freight_value", "double")),
    "raw_products": (("product_weight_g", "double"), ("product_length_cm", "double"),
                     ("product_height_cm", "double"), ("product_width_cm", "double")),
    "raw_payments": (("payment_sequential", "long"), ("payment_installments", "long"),
                     ("payment_value", "double")),
    "raw_reviews": (("review_score", "long"), ("review_creation_date", "ts")),
}

_VALIDATORS = {"ts": is_valid_ts, "long": is_valid_long, "double": is_valid_double}


def unparseable_values(table: str) -> Column:
    """The columns of a raw row that do not parse, each with its text, whether silver keeps the row or not."""
    found = []
    for c, kind in CAST_CHECKS[table]:
        v = nullify(F.col(c))
        found.append(F.when(v.isNotNull() & ~_VALIDATORS[kind](v), F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    return F.array_compact(F.array(*found))


def unparseable(table: str) -> Column:
    """The first value of a raw row that does not parse, as an error message; NULL where everything parses."""
    first = F.get(unparseable_values(table), F.lit(0))
    return F.concat(F.lit("cannot parse "), first["column_name"], F.lit(": "), first["value"])


def value_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: non-missing values and how many fail to parse as their silver type."""
    parts = []
    for name, checks in CAST_CHECKS.items():
        df = tables[name]
        aggs = []
        for c, kind in checks:
            v = nullify(F.col(c))
            aggs.append(F.count(v).alias(f"c_{c}"))
            aggs.append(F.count_if(v.isNotNull() & ~_VALIDATORS[kind](v)).alias(f"f_{c}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `c_{c}`, `f_{c}`" for c, _ in checks)
        long = wide.selectExpr(f"stack({len(checks)}, {stack}) AS (column_name, checked, failed)")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("checked").cast("long"), F.col("failed").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_drop_report(raw_orders: DataFrame, raw_items: DataFrame, raw_payments: DataFrame,
                       raw_reviews: DataFrame) -> DataFrame:
    """Every raw row accounted for: kept in its fact table or dropped, by reason."""
    def reasons(df: DataFrame, table: str, reason: F.Column) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), reason.alias("reason"))

    oid = nullify(F.col("order_id"))
    price = nullify(F.col("price")).try_cast("double")
    orders = reasons(raw_orders, "fact_orders", F.when(oid.isNull(), "null_order_id").otherwise("kept"))
    items = reasons(raw_items, "fact_order_items",
                    F.when(F.coalesce(price > 0, F.lit(False)), "kept").otherwise("price_not_positive"))
    pays = reasons(raw_payments, "fact_payments", F.when(oid.isNull(), "null_order_id").otherwise("kept"))
    rid = nullify(F.col("review_id"))
    null_reviews = reasons(raw_reviews.filter(rid.isNull()), "fact_reviews", F.lit("null_review_id"))
    per_key = typed_reviews(raw_reviews).groupBy("review_id", "dw_load_ts").agg(F.count(F.lit(1)).alias("n"))
    kept_reviews = per_key.select(
        F.lit("fact_reviews").alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("kept").alias("reason"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("duplicate_in_batch").alias("reason"), (F.col("n") - 1).alias("n")),
        )).alias("x"),
    ).select("table_name", "x.reason", "x.n")
    counted = (orders.unionByName(items).unionByName(pays).unionByName(null_reviews)
               .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count")))
    review_counts = kept_reviews.groupBy("table_name", "reason").agg(F.sum("n").cast("long").alias("row_count"))
    out = counted.unionByName(review_counts)
    # 'kept' is always reported; other reasons only when they hold rows.
    return out.filter((F.col("row_count") > 0) | (F.col("reason") == "kept")).unionByName(
        _missing_kept(out))


def _missing_kept(counts: DataFrame) -> DataFrame:
    tables = ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews"]
    spark = counts.sparkSession
    expected = spark.createDataFrame([(t, "kept") for t in tables], "table_name string, reason string")
    return (expected.join(counts.filter(F.col("reason") == "kept"), ["table_name", "reason"], "left_anti")
            .select("table_name", "reason", F.lit(0).cast("long").alias("row_count")))


def load_volume_daily(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each raw table received per load day, with the share that repeats a row of that day.

    A day with no rows, few rows or many exact repeats points at a missing,
    partial or doubled load.
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "_load_ts"]
        day = F.col("_load_ts").cast("date").alias("load_date")
        per_row = df.groupBy(day, *cols).agg(F.count(F.lit(1)).alias("n"))
        agg = per_row.groupBy("load_date").agg(
            F.sum("n").cast("long").alias("rows_loaded"),
            F.sum(F.col("n") - 1).cast("long").alias("repeated_rows"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "load_date", "rows_loaded", "repeated_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Silver table -> (the task that fills it, the raw table it reads).
SILVER_TASKS = {
    "fact_orders": ("t_fact_orders", "raw_orders"),
    "fact_order_items": ("t_fact_items", "raw_order_items"),
    "fact_payments": ("t_fact_payments", "raw_payments"),
    "fact_reviews": ("t_fact_reviews", "raw_reviews"),
    "dim_customers": ("t_dim_customers", "raw_customers"),
    "dim_products": ("t_dim_products", "raw_products"),
}


def silver_backlog(runs: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table: how far its task has consumed the feed, and the rows and loads still waiting.

    A successful run consumes every load up to its scheduled time.  Feeds are
    counted per load before they meet the runs.
    """
    spark = runs.sparkSession
    tasks = spark.createDataFrame([(name, task) for name, (task, _) in SILVER_TASKS.items()], "name string, task string")
    done = runs.filter(F.col("state") == "SUCCEEDED").groupBy(F.col("name").alias("task")).agg(
        F.max("scheduled_time").alias("consumed_until"))
    tables = tasks.join(done, "task", "left").select("name", "consumed_until")
    loads = None
    for name, (_, feed) in SILVER_TASKS.items():
        part = feeds[feed].groupBy("_load_ts").agg(F.count(F.lit(1)).alias("rows")).withColumn("name", F.lit(name))
        loads = part if loads is None else loads.unionByName(part)
    waits = F.col("consumed_until").isNull() | (F.col("_load_ts") > F.col("consumed_until"))
    return tables.join(loads, "name", "left").groupBy("name", "consumed_until").agg(
        F.coalesce(F.sum(F.when(waits, F.col("rows"))), F.lit(0)).alias("waiting_rows"),
        F.count(F.when(waits, F.col("_load_ts"))).alias("waiting_loads"),
        F.min(F.when(waits, F.col("_load_ts"))).alias("oldest_waiting_ts"))
