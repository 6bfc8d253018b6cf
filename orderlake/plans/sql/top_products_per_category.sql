-- uses: current_orders, distinct_lines, newest_products
SELECT category_name_en, CAST(sales_rank AS INTEGER) AS sales_rank, product_id, revenue, orders
FROM (
    SELECT *, row_number() OVER (PARTITION BY category_name_en ORDER BY revenue DESC, product_id ASC) AS sales_rank
    FROM (
        SELECT p.category_name_en, l.product_id,
               CAST(round(sum(CAST(l.price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue,
               count(DISTINCT l.order_id) AS orders
        FROM distinct_lines l
        JOIN current_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
        JOIN newest_products p ON p.product_id = l.product_id
        GROUP BY 1, 2
    ) a
) r
WHERE sales_rank <= 10
