-- uses: current_orders
SELECT CAST(purchase_ts AS DATE) AS order_date, count(*) AS orders,
       quantile_cont(date_diff('second', purchase_ts, approved_ts) / 3600.0, 0.5) AS median_hours,
       max(date_diff('second', purchase_ts, approved_ts) / 3600.0) AS max_hours
FROM current_orders
WHERE purchase_ts IS NOT NULL AND approved_ts IS NOT NULL
GROUP BY 1
