-- uses: current_orders
SELECT CAST(purchase_ts AS DATE) AS order_date, order_status, count(*) AS orders
FROM current_orders GROUP BY 1, 2
