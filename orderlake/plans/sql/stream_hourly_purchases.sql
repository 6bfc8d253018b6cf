SELECT date_trunc('hour', ts) AS window_start, count(DISTINCT order_id) AS orders, count(*) AS raw_rows
FROM (
    SELECT nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') AS order_id,
           strptime(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS ts
    FROM raw_orders
) t
WHERE ts IS NOT NULL
GROUP BY 1
