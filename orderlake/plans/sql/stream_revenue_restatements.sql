-- uses: fact_orders, fact_order_items
-- Figures of each day at every load that brought pairs of delivered orders and lines.
WITH pairs AS (
    SELECT CAST(o.purchase_ts AS DATE) AS order_date, greatest(o.dw_load_ts, i.dw_load_ts) AS load_ts, o.order_id,
           CAST(i.total_value AS DECIMAL(24,6)) AS total
    FROM fact_orders o JOIN fact_order_items i USING (order_id)
    WHERE o.order_status = 'delivered'
), versions AS (
    SELECT v.order_date, v.load_ts, count(DISTINCT p.order_id) AS total_orders, round(sum(p.total), 2) AS gross
    FROM (SELECT DISTINCT order_date, load_ts FROM pairs) v
    JOIN pairs p ON p.order_date IS NOT DISTINCT FROM v.order_date AND p.load_ts <= v.load_ts
    GROUP BY 1, 2
)
SELECT order_date, load_ts, row_number() OVER days AS version, total_orders, CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(coalesce(gross, 0) - coalesce(lag(gross) OVER days, 0) AS DOUBLE) AS revenue_change
FROM versions
WINDOW days AS (PARTITION BY order_date ORDER BY load_ts)
