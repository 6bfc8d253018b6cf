-- uses: current_orders, dim_customers
SELECT c.state, count(*) AS orders, avg(o.delivery_delay_days) AS mean_delay_days,
       CAST((2 * count(*) FILTER (WHERE o.is_late) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_pct,
       max(o.delivery_delay_days) AS max_delay_days
FROM current_orders o
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL
GROUP BY 1
