-- Typed order facts: null tokens, trimmed lower-case status, parsed times, delay in days.
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, delivered_ts,
       estimated_delivery_ts,
       date_diff('second', estimated_delivery_ts, delivered_ts) / 86400.0 AS delivery_delay_days,
       coalesce(date_diff('second', estimated_delivery_ts, delivered_ts) > 0, false) AS is_late,
       dw_load_ts
FROM (
    SELECT nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') AS order_id,
           nullif(nullif(nullif(customer_id, 'NULL'), 'null'), '') AS customer_id,
           trim(lower(nullif(nullif(nullif(order_status, 'NULL'), 'null'), '')), ' ') AS order_status,
           strptime(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS purchase_ts,
           strptime(nullif(nullif(nullif(order_approved_at, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS approved_ts,
           strptime(nullif(nullif(nullif(order_delivered_customer_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS delivered_ts,
           strptime(nullif(nullif(nullif(order_estimated_delivery_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS estimated_delivery_ts,
           _load_ts AS dw_load_ts
    FROM raw_orders
) t
WHERE order_id IS NOT NULL
