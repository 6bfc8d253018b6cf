-- uses: fact_payments
-- Payment methods as written: orders, total, mean instalments (1 place) and mean payment.
SELECT payment_type, order_count,
       CAST(round(total, 2) AS DOUBLE) AS total_value,
       CASE WHEN n_inst > 0 THEN CAST(sign(inst) * ((2 * abs(inst) * 10 + n_inst) // (2 * n_inst)) AS DOUBLE) / 10 END AS avg_installments,
       CASE WHEN n_val > 0 THEN CAST(sign(tu) * ((2 * abs(tu) + n_val * 10000) // (2 * n_val * 10000)) AS DOUBLE) / 100 END AS avg_payment
FROM (
    SELECT payment_type,
           count(DISTINCT order_id) AS order_count,
           sum(CAST(payment_value AS DECIMAL(24,6))) AS total,
           CAST(sum(CAST(payment_value AS DECIMAL(24,6))) * 1000000 AS HUGEINT) AS tu,
           count(payment_value) AS n_val,
           CAST(sum(payment_installments) AS HUGEINT) AS inst,
           count(payment_installments) AS n_inst
    FROM fact_payments
    GROUP BY 1
) t
