-- uses: clean_customers
-- Location history: a version opens where city or state differs from the key's previous row.
SELECT customer_id, customer_unique_id, zip_code_prefix, city, state,
       lead(load_ts) OVER w IS NULL AS is_current,
       load_ts AS dw_start_ts,
       lead(load_ts) OVER w AS dw_end_ts
FROM (
    SELECT *,
           lag(load_ts) OVER p IS NULL
           OR city IS DISTINCT FROM lag(city) OVER p
           OR state IS DISTINCT FROM lag(state) OVER p AS opens
    FROM clean_customers
    WINDOW p AS (PARTITION BY customer_id ORDER BY load_ts)
) c
WHERE opens
WINDOW w AS (PARTITION BY customer_id ORDER BY load_ts)
