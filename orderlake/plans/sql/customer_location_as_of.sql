-- uses: dim_customers
SELECT customer_id, zip_code_prefix, city, state, dw_start_ts AS valid_from
FROM dim_customers
WHERE dw_start_ts <= TIMESTAMP '2022-07-01 00:00:00'
  AND (dw_end_ts IS NULL OR dw_end_ts > TIMESTAMP '2022-07-01 00:00:00')
