"""Current views of append-only silver tables.

Facts are appended once per load batch, so an order sent three times has
three rows.  Reports that describe the present use these snapshots instead:
the newest load of each order, each distinct line once, the newest product
row and each customer's current location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import keep_first

LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price",
                "freight_value", "total_value")
PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value")


def current_orders(fact_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per order id, the row of its newest load; ties go to the smallest (status, purchase time).

    ``columns`` names what the caller needs besides id, status and times of
    purchase and load, so that nothing else is read, typed or shuffled.
    Further ties are broken by the columns kept, in table order.
    """
    if columns is not None:
        needed = {"order_id", "order_status", "purchase_ts", "dw_load_ts", *columns}
        fact_orders = fact_orders.select(*[c for c in fact_orders.columns if c in needed])
    return keep_first(fact_orders, ["order_id"], ["order_status", "purchase_ts"], newest="dw_load_ts")


def distinct_lines(fact_order_items: DataFrame) -> DataFrame:
    """Each distinct order line once, whatever the number of times it was loaded."""
    return fact_order_items.select(*LINE_COLUMNS).distinct()


def distinct_payments(fact_payments: DataFrame) -> DataFrame:
    """Each distinct payment once."""
    return fact_payments.select(*PAYMENT_COLUMNS).distinct()


def newest_products(dim_products: DataFrame) -> DataFrame:
    """Per product id, the dimension row of its newest load."""
    return keep_first(dim_products, ["product_id"], newest="dw_load_ts")


def current_locations(dim_customers: DataFrame) -> DataFrame:
    """Each customer's current version."""
    return dim_customers.filter(F.col("is_current"))


def newest_reviews(fact_reviews: DataFrame) -> DataFrame:
    """Per review id, the row of its newest load; ties go to the smallest (order id, score)."""
    return keep_first(fact_reviews, ["review_id"], ["order_id", "review_score"], newest="dw_load_ts")
