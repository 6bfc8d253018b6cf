-- uses: fact_reviews
WITH counts AS (
    SELECT 'fact_orders' AS table_name,
           CASE WHEN nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') IS NULL THEN 'null_order_id' ELSE 'kept' END AS reason,
           count(*) AS row_count
    FROM raw_orders GROUP BY 1, 2
    UNION ALL
    SELECT 'fact_order_items',
           CASE WHEN coalesce(TRY_CAST(nullif(nullif(nullif(price, 'NULL'), 'null'), '') AS DOUBLE) > 0, false) THEN 'kept' ELSE 'price_not_positive' END,
           count(*)
    FROM raw_order_items GROUP BY 1, 2
    UNION ALL
    SELECT 'fact_payments',
           CASE WHEN nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') IS NULL THEN 'null_order_id' ELSE 'kept' END,
           count(*)
    FROM raw_payments GROUP BY 1, 2
    UNION ALL
    SELECT 'fact_reviews', 'null_review_id', count(*)
    FROM raw_reviews WHERE nullif(nullif(nullif(review_id, 'NULL'), 'null'), '') IS NULL
    UNION ALL
    SELECT 'fact_reviews', 'kept', count(*) FROM fact_reviews
    UNION ALL
    SELECT 'fact_reviews', 'duplicate_in_batch',
           (SELECT count(*) FROM raw_reviews WHERE nullif(nullif(nullif(review_id, 'NULL'), 'null'), '') IS NOT NULL)
           - (SELECT count(*) FROM fact_reviews)
)
SELECT table_name, reason, CAST(row_count AS BIGINT) AS row_count
FROM counts WHERE row_count > 0 OR reason = 'kept'
