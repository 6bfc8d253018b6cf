-- uses: dim_customers
SELECT customer_id, customer_unique_id, zip_code_prefix, city, state, dw_start_ts AS since
FROM dim_customers WHERE is_current
