-- uses: fact_orders
WITH per_load AS (
    SELECT order_id, dw_load_ts, min(order_status) AS status FROM fact_orders GROUP BY 1, 2
)
SELECT order_id, count(*) AS loads,
       arg_min_null(status, dw_load_ts) AS first_status,
       arg_max_null(status, dw_load_ts) AS last_status,
       min(dw_load_ts) AS first_load_ts, max(dw_load_ts) AS last_load_ts,
       arg_min_null(status, dw_load_ts) IS DISTINCT FROM arg_max_null(status, dw_load_ts) AS changed
FROM per_load
GROUP BY order_id
HAVING count(*) >= 2
