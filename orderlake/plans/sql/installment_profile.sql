-- uses: fact_payments
SELECT payment_type, payment_installments, payments, amount,
       CAST((2 * payments * 10000 + sum(payments) OVER (PARTITION BY payment_type))
            // (2 * sum(payments) OVER (PARTITION BY payment_type)) AS DOUBLE) / 100 AS share_pct
FROM (
    SELECT trim(lower(payment_type), ' ') AS payment_type, payment_installments, count(*) AS payments,
           CAST(round(sum(CAST(payment_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS amount
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
          FROM fact_payments) d
    GROUP BY 1, 2
) t
