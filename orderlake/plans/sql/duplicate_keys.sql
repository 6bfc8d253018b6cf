-- uses: fact_orders, fact_reviews, dim_products
SELECT 'fact_orders' AS table_name, order_id AS key_value, count(*) AS row_count
FROM fact_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_reviews', review_id, count(*) FROM fact_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_id, count(*) FROM dim_products GROUP BY product_id HAVING count(*) > 1
