-- uses: distinct_lines, newest_products
SELECT category_name_en, lines,
       CASE WHEN pu > 0 THEN CAST((2 * fu * 10000 + pu) // (2 * pu) AS DOUBLE) / 100 END AS freight_pct,
       mean_weight_g
FROM (
    SELECT p.category_name_en, count(*) AS lines,
           CAST(sum(CAST(l.freight_value AS DECIMAL(24,6))) FILTER (WHERE l.freight_value IS NOT NULL) * 1000000 AS HUGEINT) AS fu,
           CAST(sum(CAST(l.price AS DECIMAL(24,6))) FILTER (WHERE l.freight_value IS NOT NULL) * 1000000 AS HUGEINT) AS pu,
           avg(p.weight_g) AS mean_weight_g
    FROM distinct_lines l JOIN newest_products p ON p.product_id = l.product_id
    GROUP BY 1
) t
