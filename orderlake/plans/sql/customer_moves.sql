-- uses: dim_customers
SELECT customer_id, count(*) AS versions, count(*) - 1 AS moves,
       min(dw_start_ts) FILTER (WHERE rk = 2) AS first_move_ts,
       max(dw_start_ts) AS last_move_ts,
       count(DISTINCT state) AS states
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY dw_start_ts) AS rk FROM dim_customers) t
GROUP BY customer_id
HAVING count(*) >= 2
