SELECT CAST(_load_ts AS DATE) AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (WHERE CAST(_load_ts AS DATE) - pdate > 1) AS late_rows,
       CAST(max(CAST(_load_ts AS DATE) - pdate) AS INTEGER) AS max_lag_days
FROM (
    SELECT _load_ts,
           CAST(strptime(nullif(nullif(nullif(order_purchase_timestamp, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS pdate
    FROM raw_orders
) t
GROUP BY 1
