-- uses: fact_order_items, fact_orders
SELECT order_id, count(*) AS lines, min(dw_load_ts) AS first_load_ts,
       CAST(round(sum(CAST(total_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS amount
FROM fact_order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id)
GROUP BY order_id
