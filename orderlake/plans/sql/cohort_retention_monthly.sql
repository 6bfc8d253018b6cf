-- uses: current_orders, dim_customers
WITH pm AS (
    SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.purchase_ts)::DATE AS month
    FROM current_orders o
    JOIN (SELECT * FROM dim_customers WHERE is_current) c ON c.customer_id = o.customer_id
    WHERE o.purchase_ts IS NOT NULL
), f AS (
    SELECT person, min(month) AS cohort FROM pm GROUP BY 1
), s AS (
    SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1
)
SELECT f.cohort,
       CAST((year(pm.month) * 12 + month(pm.month)) - (year(f.cohort) * 12 + month(f.cohort)) AS INTEGER) AS months_since,
       count(*) AS buyers, any_value(s.cohort_size) AS cohort_size
FROM pm JOIN f ON pm.person IS NOT DISTINCT FROM f.person JOIN s ON s.cohort = f.cohort
GROUP BY 1, 2
