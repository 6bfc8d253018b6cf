SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders UNION ALL
SELECT 'raw_order_items', count(*) FROM raw_order_items UNION ALL
SELECT 'raw_customers', count(*) FROM raw_customers UNION ALL
SELECT 'raw_products', count(*) FROM raw_products UNION ALL
SELECT 'raw_payments', count(*) FROM raw_payments UNION ALL
SELECT 'raw_reviews', count(*) FROM raw_reviews UNION ALL
SELECT 'raw_sellers', count(*) FROM raw_sellers
