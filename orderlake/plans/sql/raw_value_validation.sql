-- Values of each cast column that do not parse as their silver type.
SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), '') IS NOT NULL AND NOT (regexp_full_match(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS failed FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, count(nullif(nullif(nullif(order_approved_at, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(order_approved_at, 'NULL'), 'null'), '') IS NOT NULL AND NOT (regexp_full_match(nullif(nullif(nullif(order_approved_at, 'NULL'), 'null'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(nullif(nullif(nullif(order_approved_at, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS failed FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(nullif(nullif(nullif(order_delivered_customer_date, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(order_delivered_customer_date, 'NULL'), 'null'), '') IS NOT NULL AND NOT (regexp_full_match(nullif(nullif(nullif(order_delivered_customer_date, 'NULL'), 'null'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(nullif(nullif(nullif(order_delivered_customer_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS failed FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(nullif(nullif(nullif(order_estimated_delivery_date, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(order_estimated_delivery_date, 'NULL'), 'null'), '') IS NOT NULL AND NOT (regexp_full_match(nullif(nullif(nullif(order_estimated_delivery_date, 'NULL'), 'null'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(nullif(nullif(nullif(order_estimated_delivery_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS failed FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(nullif(nullif(nullif(order_item_id, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(order_item_id, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(order_item_id, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, count(nullif(nullif(nullif(price, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(price, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(price, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, count(nullif(nullif(nullif(freight_value, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(freight_value, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(freight_value, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_order_items
UNION ALL
SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, count(nullif(nullif(nullif(product_weight_g, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(product_weight_g, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(product_weight_g, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, count(nullif(nullif(nullif(product_length_cm, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(product_length_cm, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(product_length_cm, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, count(nullif(nullif(nullif(product_height_cm, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(product_height_cm, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(product_height_cm, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, count(nullif(nullif(nullif(product_width_cm, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(product_width_cm, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(product_width_cm, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_products
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, count(nullif(nullif(nullif(payment_sequential, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(payment_sequential, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(payment_sequential, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_installments' AS column_name, count(nullif(nullif(nullif(payment_installments, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(payment_installments, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(payment_installments, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_payments
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_value' AS column_name, count(nullif(nullif(nullif(payment_value, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(payment_value, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(payment_value, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_payments
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_score' AS column_name, count(nullif(nullif(nullif(review_score, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(review_score, 'NULL'), 'null'), '') IS NOT NULL AND NOT (TRY_CAST(nullif(nullif(nullif(review_score, 'NULL'), 'null'), '') AS DOUBLE) IS NOT NULL)) AS failed FROM raw_reviews
UNION ALL
SELECT 'raw_reviews' AS table_name, 'review_creation_date' AS column_name, count(nullif(nullif(nullif(review_creation_date, 'NULL'), 'null'), '')) AS checked, count(*) FILTER (WHERE nullif(nullif(nullif(review_creation_date, 'NULL'), 'null'), '') IS NOT NULL AND NOT (regexp_full_match(nullif(nullif(nullif(review_creation_date, 'NULL'), 'null'), ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(nullif(nullif(nullif(review_creation_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS failed FROM raw_reviews
