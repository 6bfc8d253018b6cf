-- Product rows with English category, typed sizes and volume, one per id and batch.
SELECT product_id, category_name_pt, category_name_en, weight_g, length_cm, height_cm,
       width_cm, volume_cm3, dw_load_ts
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY product_id, dw_load_ts
               ORDER BY category_name_pt ASC NULLS LAST, category_name_en ASC NULLS LAST,
                        weight_g ASC NULLS LAST, length_cm ASC NULLS LAST, height_cm ASC NULLS LAST,
                        width_cm ASC NULLS LAST, volume_cm3 ASC NULLS LAST) AS rn
    FROM (
        SELECT p.product_id, p.cat AS category_name_pt, coalesce(t.en, p.cat) AS category_name_en,
               p.weight_g, p.length_cm, p.height_cm, p.width_cm,
               round(p.length_cm * p.height_cm * p.width_cm, 2) AS volume_cm3,
               p.dw_load_ts
        FROM (
            SELECT nullif(nullif(nullif(product_id, 'NULL'), 'null'), '') AS product_id,
                   nullif(nullif(nullif(product_category_name, 'NULL'), 'null'), '') AS cat,
                   CAST(nullif(nullif(nullif(product_weight_g, 'NULL'), 'null'), '') AS DOUBLE) AS weight_g,
                   CAST(nullif(nullif(nullif(product_length_cm, 'NULL'), 'null'), '') AS DOUBLE) AS length_cm,
                   CAST(nullif(nullif(nullif(product_height_cm, 'NULL'), 'null'), '') AS DOUBLE) AS height_cm,
                   CAST(nullif(nullif(nullif(product_width_cm, 'NULL'), 'null'), '') AS DOUBLE) AS width_cm,
                   _load_ts AS dw_load_ts
            FROM raw_products
        ) p
        LEFT JOIN (
            SELECT nullif(nullif(nullif(product_category_name, 'NULL'), 'null'), '') AS cat,
                   nullif(nullif(nullif(product_category_name_english, 'NULL'), 'null'), '') AS en
            FROM raw_category_translation
        ) t ON p.cat = t.cat
    ) j
) d
WHERE rn = 1
