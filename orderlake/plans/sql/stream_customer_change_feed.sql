-- uses: dim_customers
SELECT customer_id, dw_start_ts AS change_ts,
       CASE WHEN lag(dw_start_ts) OVER w IS NULL THEN 'new' ELSE 'move' END AS change_type,
       city, state,
       lag(city) OVER w AS previous_city, lag(state) OVER w AS previous_state
FROM dim_customers
WINDOW w AS (PARTITION BY customer_id ORDER BY dw_start_ts)
