-- uses: dim_products
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dw_load_ts DESC) AS rn
    FROM dim_products
) t WHERE rn = 1
