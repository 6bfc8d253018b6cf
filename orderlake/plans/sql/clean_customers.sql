-- Customer rows per load batch: city and state upper-cased and space-trimmed, one per id.
SELECT customer_id, customer_unique_id, zip_code_prefix, city, state, load_ts
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id, load_ts
               ORDER BY customer_unique_id ASC NULLS LAST, zip_code_prefix ASC NULLS LAST,
                        city ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM (
        SELECT nullif(nullif(nullif(customer_id, 'NULL'), 'null'), '') AS customer_id,
               nullif(nullif(nullif(customer_unique_id, 'NULL'), 'null'), '') AS customer_unique_id,
               nullif(nullif(nullif(customer_zip_code_prefix, 'NULL'), 'null'), '') AS zip_code_prefix,
               trim(upper(nullif(nullif(nullif(customer_city, 'NULL'), 'null'), '')), ' ') AS city,
               trim(upper(nullif(nullif(nullif(customer_state, 'NULL'), 'null'), '')), ' ') AS state,
               _load_ts AS load_ts
        FROM raw_customers
    ) t
) d
WHERE rn = 1
