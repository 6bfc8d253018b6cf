-- uses: current_orders, dim_customers
-- Every delivered order's delay per customer state, sorted: what the delay quantiles summarise.
SELECT c.state, count(*) AS orders, list(o.delivery_delay_days ORDER BY o.delivery_delay_days) AS delays
FROM current_orders o
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL
GROUP BY 1
