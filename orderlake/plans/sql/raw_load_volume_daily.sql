-- Rows and exact repeats per raw table and load day.
SELECT 'raw_orders' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_orders
    GROUP BY 1, order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
) t GROUP BY load_date
UNION ALL
SELECT 'raw_order_items' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_order_items
    GROUP BY 1, order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
) t GROUP BY load_date
UNION ALL
SELECT 'raw_customers' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_customers
    GROUP BY 1, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
) t GROUP BY load_date
UNION ALL
SELECT 'raw_products' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_products
    GROUP BY 1, product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) t GROUP BY load_date
UNION ALL
SELECT 'raw_payments' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_payments
    GROUP BY 1, order_id, payment_sequential, payment_type, payment_installments, payment_value
) t GROUP BY load_date
UNION ALL
SELECT 'raw_reviews' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_reviews
    GROUP BY 1, review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
) t GROUP BY load_date
UNION ALL
SELECT 'raw_sellers' AS table_name, load_date, CAST(sum(n) AS BIGINT) AS rows_loaded, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS n FROM raw_sellers
    GROUP BY 1, seller_id, seller_zip_code_prefix, seller_city, seller_state
) t GROUP BY load_date
