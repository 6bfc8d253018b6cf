-- uses: fact_orders, fact_order_items, dim_customers
-- Per customer first: spending and latest purchase as of 2023-07-01; then one row per current location.
WITH spent AS (
    SELECT order_id, sum(CAST(total_value AS DECIMAL(24,6))) AS value
    FROM fact_order_items GROUP BY order_id
), bought AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(value) AS value,
           CAST(max(purchase_ts) AS DATE) AS last_day
    FROM fact_orders JOIN spent USING (order_id) GROUP BY customer_id
), homes AS (
    SELECT customer_id, city, state, count(*) AS versions
    FROM dim_customers WHERE is_current GROUP BY customer_id, city, state
)
SELECT h.customer_id, h.city, h.state, b.orders AS frequency,
       CAST(round(b.value * h.versions, 2) AS DOUBLE) AS monetary,
       CAST(DATE '2023-07-01' - b.last_day AS BIGINT) AS recency_days
FROM homes h JOIN bought b ON b.customer_id = h.customer_id
