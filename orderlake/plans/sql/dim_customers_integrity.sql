-- uses: dim_customers
WITH v AS (
    SELECT *, lead(dw_start_ts) OVER (PARTITION BY customer_id ORDER BY dw_start_ts) AS next_start,
           row_number() OVER (PARTITION BY customer_id ORDER BY dw_start_ts DESC) = 1 AS is_last
    FROM dim_customers
), c AS (
    SELECT customer_id, count(*) AS versions,
           count(*) FILTER (WHERE is_current) AS cur,
           count(*) FILTER (WHERE is_current AND dw_end_ts IS NOT NULL) AS cur_end,
           count(*) FILTER (WHERE NOT is_current AND dw_end_ts IS NULL) AS closed_open,
           count(*) FILTER (WHERE NOT is_last AND dw_end_ts IS DISTINCT FROM next_start) AS gaps
    FROM v GROUP BY customer_id
)
SELECT customer_id, 'current_count' AS problem, versions FROM c WHERE cur <> 1
UNION ALL SELECT customer_id, 'current_has_end', versions FROM c WHERE cur_end > 0
UNION ALL SELECT customer_id, 'closed_without_end', versions FROM c WHERE closed_open > 0
UNION ALL SELECT customer_id, 'gap_or_overlap', versions FROM c WHERE gaps > 0
