-- uses: distinct_lines, fact_payments
WITH i AS (
    SELECT order_id, sum(CAST(price AS DECIMAL(24,6)) + CAST(coalesce(freight_value, 0) AS DECIMAL(24,6))) AS items_value
    FROM distinct_lines WHERE order_id IS NOT NULL GROUP BY 1
), p AS (
    SELECT order_id, sum(CAST(coalesce(payment_value, 0) AS DECIMAL(24,6))) AS paid_value
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
          FROM fact_payments) d
    WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, CAST(i.items_value AS DOUBLE) AS items_value,
       CAST(p.paid_value AS DOUBLE) AS paid_value,
       CAST(coalesce(p.paid_value, 0) - coalesce(i.items_value, 0) AS DOUBLE) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
WHERE i.order_id IS NULL OR p.order_id IS NULL
   OR abs(coalesce(p.paid_value, 0) - coalesce(i.items_value, 0)) >= 0.01
