-- uses: current_orders, distinct_lines, newest_products
SELECT date_trunc('month', o.purchase_ts)::DATE AS purchase_month, p.category_name_en,
       count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(round(sum(CAST(l.total_value AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM distinct_lines l
JOIN current_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
LEFT JOIN newest_products p ON p.product_id = l.product_id
GROUP BY 1, 2
