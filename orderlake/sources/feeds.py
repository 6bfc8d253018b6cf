"""Feed layouts: the column lists of the eight raw feeds and the silver tables.

Raw tables hold every data column as text plus ``_load_ts``; silver schemas
are typed.  The column names and their order are the feeds' own (including
the spelling ``lenght``), since loading binds CSV fields by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Data columns of each raw feed, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "raw_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "raw_products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "raw_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ),
    "raw_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_category_translation": ("product_category_name", "product_category_name_english"),
}

# Landing folder name of each feed that arrives as files, and its raw table.
LANDING_FEEDS: dict[str, str] = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "payments": "raw_payments",
    "reviews": "raw_reviews",
    "customers": "raw_customers",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "category_translation": "raw_category_translation",
}

# The seven feeds counted by the load check (the translation is left out).
COUNTED_RAW_TABLES = (
    "raw_orders", "raw_order_items", "raw_customers", "raw_products",
    "raw_payments", "raw_reviews", "raw_sellers",
)


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw table plus its load time."""
    fields = [StructField(c, StringType(), True) for c in RAW_COLUMNS[table]]
    fields.append(StructField("_load_ts", TimestampNTZType(), True))
    return StructType(fields)


_S, _L, _D, _B, _T = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SILVER_SCHEMAS: dict[str, StructType] = {
    "fact_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("purchase_ts", _T),
        ("approved_ts", _T), ("delivered_ts", _T), ("estimated_delivery_ts", _T),
        ("delivery_delay_days", _D), ("is_late", _B), ("dw_load_ts", _T),
    ),
    "fact_order_items": _schema(
        ("order_id", _S), ("order_item_id", _L), ("product_id", _S), ("seller_id", _S),
        ("price", _D), ("freight_value", _D), ("total_value", _D), ("dw_load_ts", _T),
    ),
    "fact_payments": _schema(
        ("order_id", _S), ("payment_sequential", _L), ("payment_type", _S),
        ("payment_installments", _L), ("payment_value", _D), ("dw_load_ts", _T),
    ),
    "fact_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _L), ("has_comment", _B),
        ("review_creation_ts", _T), ("dw_load_ts", _T),
    ),
    "dim_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("zip_code_prefix", _S),
        ("city", _S), ("state", _S), ("is_current", _B), ("dw_start_ts", _T),
        ("dw_end_ts", _T),
    ),
    "dim_products": _schema(
        ("product_id", _S), ("category_name_pt", _S), ("category_name_en", _S),
        ("weight_g", _D), ("length_cm", _D), ("height_cm", _D), ("width_cm", _D),
        ("volume_cm3", _D), ("dw_load_ts", _T),
    ),
}
