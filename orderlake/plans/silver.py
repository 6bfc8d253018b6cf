"""Silver transforms: raw text rows into typed facts and dimensions.

Each function takes raw rows (any number of load batches, ``_load_ts`` marking
the batch) and returns silver rows with ``dw_load_ts`` set to the batch's
load time.  They are pure, so the same code serves a full rebuild, a stream
micro-batch and a replay of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    nullify_all,
    parse_double,
    parse_long,
    parse_ts,
    seconds_between,
    strip_spaces,
)
from orderlake.operators import keep_first, location_versions


def fact_orders(raw_orders: DataFrame, *carried: str) -> DataFrame:
    """Typed orders with delivery delay in days and a never-NULL late flag.

    Rows without an order id are dropped; repeated rows stay.  Status is
    lower-cased and space-trimmed.  The delay is delivered minus estimated in
    seconds over 86400, NULL when either time is missing.  Unparseable time
    text fails the query.  ``carried`` names raw columns to keep as text.
    """
    r = nullify_all(raw_orders).filter(F.col("order_id").isNotNull())
    delivered = parse_ts(F.col("order_delivered_customer_date"), "order_delivered_customer_date")
    estimated = parse_ts(F.col("order_estimated_delivery_date"), "order_estimated_delivery_date")
    typed = r.select(
        "order_id",
        "customer_id",
        strip_spaces(F.lower("order_status")).alias("order_status"),
        parse_ts(F.col("order_purchase_timestamp"), "order_purchase_timestamp").alias("purchase_ts"),
        parse_ts(F.col("order_approved_at"), "order_approved_at").alias("approved_ts"),
        delivered.alias("delivered_ts"),
        estimated.alias("estimated_delivery_ts"),
        F.col("_load_ts").alias("dw_load_ts"),
        *carried,
    )
    delay = seconds_between(F.col("estimated_delivery_ts"), F.col("delivered_ts")).cast("double") / F.lit(86400.0)
    return typed.select(
        "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts",
        "delivered_ts", "estimated_delivery_ts",
        delay.alias("delivery_delay_days"),
        F.coalesce(delay > 0, F.lit(False)).alias("is_late"),
        "dw_load_ts",
        *carried,
    )


def fact_order_items(raw_items: DataFrame, *carried: str) -> DataFrame:
    """Typed order lines with a line total; lines without a positive price are dropped.

    ``total_value`` is price plus freight, NULL when freight is NULL.  There
    is no key filter and no dedup.  ``carried`` names raw columns to keep as text.
    """
    r = nullify_all(raw_items)
    price = parse_double(F.col("price"), "price")
    freight = parse_double(F.col("freight_value"), "freight_value")
    typed = r.select(
        "order_id",
        parse_long(F.col("order_item_id"), "order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        price.alias("price"),
        freight.alias("freight_value"),
        F.col("_load_ts").alias("dw_load_ts"),
        *carried,
    ).filter(F.col("price") > 0)
    return typed.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_value"),
        "dw_load_ts",
        *carried,
    )


def fact_payments(raw_payments: DataFrame) -> DataFrame:
    """Typed payments; rows without an order id are dropped, the type is kept as written."""
    r = nullify_all(raw_payments).filter(F.col("order_id").isNotNull())
    return r.select(
        "order_id",
        parse_long(F.col("payment_sequential"), "payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_long(F.col("payment_installments"), "payment_installments").alias("payment_installments"),
        parse_double(F.col("payment_value"), "payment_value").alias("payment_value"),
        F.col("_load_ts").alias("dw_load_ts"),
    )


REVIEW_ORDER = ("order_id", "review_score", "has_comment", "review_creation_ts")


def typed_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews typed but not deduplicated (NULL review ids dropped)."""
    r = nullify_all(raw_reviews).filter(F.col("review_id").isNotNull())
    msg = F.col("review_comment_message")
    return r.select(
        "review_id",
        "order_id",
        parse_long(F.col("review_score"), "review_score").alias("review_score"),
        (msg.isNotNull() & (strip_spaces(msg) != F.lit(""))).alias("has_comment"),
        parse_ts(F.col("review_creation_date"), "review_creation_date").alias("review_creation_ts"),
        F.col("_load_ts").alias("dw_load_ts"),
    )


def fact_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Typed reviews with a has-comment flag, one row per review id and load batch.

    A comment counts when the message is non-NULL and not blank after trimming
    spaces; the title does not count.  The survivor of a batch is the smallest
    by (order_id, review_score, has_comment, review_creation_ts), NULLs last.
    """
    return keep_first(typed_reviews(raw_reviews), ["review_id", "dw_load_ts"], REVIEW_ORDER)


def clean_customers(raw_customers: DataFrame, for_history: bool = False) -> DataFrame:
    """Customer rows per load batch: zip renamed, city and state upper-cased and trimmed.

    One row per customer id and batch (NULL id is one key), the smallest by
    (customer_unique_id, zip_code_prefix, city, state) with NULLs last.  Rows
    ``for_history`` are dealt out by customer at once, so that they move only once.
    """
    r = nullify_all(raw_customers)
    if for_history:
        r = r.repartition("customer_id")
    shaped = r.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        strip_spaces(F.upper("customer_city")).alias("city"),
        strip_spaces(F.upper("customer_state")).alias("state"),
        F.col("_load_ts").alias("load_ts"),
    )
    return keep_first(shaped, ["customer_id", "load_ts"],
                      ["customer_unique_id", "zip_code_prefix", "city", "state"])


CUSTOMER_TRACKED = ("city", "state")
CUSTOMER_CARRIED = ("customer_unique_id", "zip_code_prefix")
DIM_CUSTOMER_COLUMNS = (
    "customer_id", "customer_unique_id", "zip_code_prefix", "city", "state",
    "is_current", "dw_start_ts", "dw_end_ts",
)


def dim_customers(clean: DataFrame) -> DataFrame:
    """Location history of every customer from cleaned batches, applied in load order.

    A batch row opens a version when the customer has none or its city or
    state differs (NULL compared as a value); a zip-only change or an
    unchanged re-send does nothing.  Each version ends when the next starts.
    """
    v = location_versions(clean, "customer_id", CUSTOMER_TRACKED, "load_ts", CUSTOMER_CARRIED)
    return v.select(*DIM_CUSTOMER_COLUMNS)


PRODUCT_COLUMNS = (
    "product_id", "category_name_pt", "category_name_en", "weight_g", "length_cm",
    "height_cm", "width_cm", "volume_cm3", "dw_load_ts",
)


def dim_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Product rows with English category, typed sizes and volume, one per id and batch.

    Each product matches every translation row of exactly equal category
    name; the English name falls back to the raw category.  The survivor of a
    batch is the smallest by the output columns in order, NULLs last.
    """
    p = nullify_all(raw_products)
    t = nullify_all(raw_translation).select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_en"),
    )
    # The translation is a lookup of category names: it does not grow with the
    # order data, and Spark broadcasts it by its measured size.
    joined = p.join(t, p["product_category_name"] == t["_cat"], "left")
    length = parse_double(F.col("product_length_cm"), "product_length_cm")
    height = parse_double(F.col("product_height_cm"), "product_height_cm")
    width = parse_double(F.col("product_width_cm"), "product_width_cm")
    shaped = joined.select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        F.coalesce(F.col("_en"), F.col("product_category_name")).alias("category_name_en"),
        parse_double(F.col("product_weight_g"), "product_weight_g").alias("weight_g"),
        length.alias("length_cm"),
        height.alias("height_cm"),
        width.alias("width_cm"),
        F.round(length * height * width, 2).alias("volume_cm3"),
        F.col("_load_ts").alias("dw_load_ts"),
    )
    return keep_first(shaped, ["product_id", "dw_load_ts"], PRODUCT_COLUMNS[1:-1])
