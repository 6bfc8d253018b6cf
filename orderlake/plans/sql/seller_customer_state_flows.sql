-- uses: current_orders, distinct_lines, dim_customers
WITH s AS (
    SELECT seller_id, trim(upper(seller_state), ' ') AS seller_state FROM (
        SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY _load_ts DESC, seller_state ASC NULLS LAST) AS rn
        FROM (SELECT nullif(nullif(nullif(seller_id, 'NULL'), 'null'), '') AS seller_id,
                     nullif(nullif(nullif(seller_state, 'NULL'), 'null'), '') AS seller_state, _load_ts
              FROM raw_sellers) x
    ) t WHERE rn = 1
)
SELECT s.seller_state, c.state AS customer_state, count(DISTINCT l.order_id) AS orders,
       CAST(round(sum(CAST(l.total_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM distinct_lines l
JOIN current_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
LEFT JOIN s ON s.seller_id = l.seller_id
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
GROUP BY 1, 2
