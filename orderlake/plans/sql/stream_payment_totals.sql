-- uses: fact_payments
SELECT CAST(dw_load_ts AS DATE) AS load_date, trim(lower(payment_type), ' ') AS payment_type,
       count(*) AS payments,
       CAST(round(sum(CAST(payment_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS amount
FROM fact_payments
GROUP BY 1, 2
