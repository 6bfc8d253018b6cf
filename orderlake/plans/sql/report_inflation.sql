-- uses: product_performance, seller_performance, current_orders, distinct_lines
SELECT kind, id, CAST(reported AS DOUBLE) AS reported_revenue, CAST(once AS DOUBLE) AS line_revenue,
       CAST(reported - once AS DOUBLE) AS excess
FROM (
    SELECT r.kind, r.id, r.reported, coalesce(l.once, 0) AS once
    FROM (
        SELECT 'product' AS kind, product_id AS id,
               sum(coalesce(CAST(total_revenue AS DECIMAL(28, 2)), 0)) AS reported
        FROM product_performance GROUP BY 2
        UNION ALL
        SELECT 'seller', seller_id, sum(coalesce(CAST(total_revenue AS DECIMAL(28, 2)), 0))
        FROM seller_performance GROUP BY 2
    ) r
    LEFT JOIN (
        SELECT 'product' AS kind, product_id AS id, CAST(round(sum(CAST(price AS DECIMAL(28, 4))), 2) AS DECIMAL(28, 2)) AS once
        FROM distinct_lines JOIN current_orders USING (order_id) WHERE order_status = 'delivered' GROUP BY 2
        UNION ALL
        SELECT 'seller', seller_id, CAST(round(sum(CAST(total_value AS DECIMAL(28, 4))), 2) AS DECIMAL(28, 2))
        FROM distinct_lines JOIN current_orders USING (order_id) GROUP BY 2
    ) l USING (kind, id)
) t
WHERE reported <> once
