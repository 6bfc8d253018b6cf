-- uses: fact_orders, fact_order_items, fact_payments, fact_reviews, dim_customers, dim_products
SELECT 'fact_orders' AS name, 'SUCCEEDED' AS state, (SELECT count(*) FROM fact_orders) AS rows_loaded, CAST(NULL AS VARCHAR) AS error_message
UNION ALL SELECT 'fact_order_items', 'SUCCEEDED', (SELECT count(*) FROM fact_order_items), NULL
UNION ALL SELECT 'fact_payments', 'SUCCEEDED', (SELECT count(*) FROM fact_payments), NULL
UNION ALL SELECT 'fact_reviews', 'SUCCEEDED', (SELECT count(*) FROM fact_reviews), NULL
UNION ALL SELECT 'dim_customers', 'SUCCEEDED', (SELECT count(*) FROM dim_customers), NULL
UNION ALL SELECT 'dim_products', 'SUCCEEDED', (SELECT count(*) FROM dim_products), NULL
