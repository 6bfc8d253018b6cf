-- uses: fact_orders, fact_order_items, fact_payments, fact_reviews
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders WHERE dw_load_ts = (SELECT max(_load_ts) FROM raw_orders)
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items WHERE dw_load_ts = (SELECT max(_load_ts) FROM raw_orders)
UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments WHERE dw_load_ts = (SELECT max(_load_ts) FROM raw_orders)
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews WHERE dw_load_ts = (SELECT max(_load_ts) FROM raw_orders)
