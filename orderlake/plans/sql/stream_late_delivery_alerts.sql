-- uses: fact_orders
SELECT order_id, alert_load_ts, delay_days FROM (
    SELECT order_id, dw_load_ts AS alert_load_ts, delivery_delay_days AS delay_days,
           row_number() OVER (PARTITION BY order_id ORDER BY dw_load_ts ASC, delivery_delay_days DESC) AS rn
    FROM fact_orders WHERE is_late
) t WHERE rn = 1
