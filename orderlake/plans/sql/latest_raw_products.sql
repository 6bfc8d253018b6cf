SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _load_ts DESC,
               product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
               product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
               product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
               product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
    FROM raw_products
) t WHERE rn = 1
