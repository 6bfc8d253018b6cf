-- uses: fact_orders, fact_order_items, clean_customers
-- The customer report of every month's start, each from the rows loaded before it, then each customer's step.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2021-02-01', DATE '2023-07-01', INTERVAL 1 MONTH) t(m)
), spent AS (
    SELECT month, order_id, sum(CAST(total_value AS DECIMAL(24,6))) AS value
    FROM months JOIN fact_order_items i ON i.dw_load_ts < month GROUP BY 1, 2
), bought AS (
    SELECT s.month, o.customer_id, count(DISTINCT o.order_id) AS orders, round(sum(s.value), 2) AS value,
           s.month - CAST(max(o.purchase_ts) AS DATE) AS days
    FROM spent s JOIN fact_orders o ON o.order_id = s.order_id AND o.dw_load_ts < s.month GROUP BY 1, 2
), labelled AS (
    SELECT b.month, b.customer_id,
           CASE WHEN days <= 90 AND value >= 500 THEN 'Champions' WHEN days <= 180 AND orders >= 2 THEN 'Loyal'
                WHEN days <= 90 THEN 'Recent' WHEN days > 365 THEN 'Churned' ELSE 'At Risk' END AS segment
    FROM bought b
    WHERE EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = b.customer_id AND c.load_ts < b.month)
)
SELECT now.month, before.segment AS from_segment, now.segment AS to_segment, count(*) AS customers
FROM labelled now
LEFT JOIN labelled before ON before.customer_id = now.customer_id AND before.month = now.month - INTERVAL 1 MONTH
GROUP BY 1, 2, 3
