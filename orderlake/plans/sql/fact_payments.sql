-- Typed payments; rows without an order id are dropped; the type stays as written.
SELECT * FROM (
    SELECT nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') AS order_id,
           CAST(CAST(nullif(nullif(nullif(payment_sequential, 'NULL'), 'null'), '') AS DECIMAL(38,0)) AS BIGINT) AS payment_sequential,
           nullif(nullif(nullif(payment_type, 'NULL'), 'null'), '') AS payment_type,
           CAST(CAST(nullif(nullif(nullif(payment_installments, 'NULL'), 'null'), '') AS DECIMAL(38,0)) AS BIGINT) AS payment_installments,
           CAST(nullif(nullif(nullif(payment_value, 'NULL'), 'null'), '') AS DOUBLE) AS payment_value,
           _load_ts AS dw_load_ts
    FROM raw_payments
) t
WHERE order_id IS NOT NULL
