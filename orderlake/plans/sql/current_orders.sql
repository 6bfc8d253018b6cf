-- uses: fact_orders
-- Per order id the row of its newest load, ties to the smallest (status, purchase time),
-- then the remaining columns in table order, NULLs last.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dw_load_ts DESC,
               order_status ASC NULLS LAST, purchase_ts ASC NULLS LAST,
               customer_id ASC NULLS LAST, approved_ts ASC NULLS LAST, delivered_ts ASC NULLS LAST,
               estimated_delivery_ts ASC NULLS LAST, delivery_delay_days ASC NULLS LAST,
               is_late ASC NULLS LAST) AS rn
    FROM fact_orders
) t WHERE rn = 1
