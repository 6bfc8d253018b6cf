SELECT cat AS product_category_name, count(*) AS product_rows, count(DISTINCT product_id) AS products
FROM (
    SELECT product_id, nullif(nullif(nullif(product_category_name, 'NULL'), 'null'), '') AS cat
    FROM raw_products
) p
WHERE cat IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_category_translation t WHERE t.product_category_name = p.cat)
GROUP BY cat
