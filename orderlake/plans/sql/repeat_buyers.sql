-- uses: current_orders, dim_customers
SELECT c.customer_unique_id, count(DISTINCT o.customer_id) AS accounts, count(DISTINCT o.order_id) AS orders,
       min(o.purchase_ts) AS first_purchase, max(o.purchase_ts) AS last_purchase,
       count(DISTINCT o.order_id) >= 2 AS is_repeat
FROM current_orders o
JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
GROUP BY 1
