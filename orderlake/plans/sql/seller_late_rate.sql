-- uses: current_orders, fact_order_items
SELECT seller_id, orders, late_orders,
       CAST((2 * late_orders * 10000 + orders) // (2 * orders) AS DOUBLE) / 100 AS late_pct
FROM (
    SELECT p.seller_id, count(DISTINCT p.order_id) AS orders,
           count(DISTINCT p.order_id) FILTER (WHERE o.is_late) AS late_orders
    FROM (SELECT DISTINCT order_id, seller_id FROM fact_order_items) p
    JOIN current_orders o ON o.order_id = p.order_id
    WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL
    GROUP BY 1
) t
