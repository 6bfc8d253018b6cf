-- uses: current_orders, distinct_lines, dim_customers
SELECT c.state, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS buyers,
       CAST(round(sum(CAST(l.total_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM current_orders o
JOIN distinct_lines l ON l.order_id = o.order_id
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1
