-- uses: dim_products, fact_order_items, fact_orders, fact_reviews
-- Delivered lines per product and English category, reviews attached per order.
SELECT product_id, category_name_en, total_orders,
       CAST(round(revenue, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN n > 0 THEN CAST(sign(ru) * ((2 * abs(ru) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100 END AS avg_price,
       CASE WHEN n_scores > 0 THEN CAST(sign(score_sum) * ((2 * abs(score_sum) * 100 + n_scores) // (2 * n_scores)) AS DOUBLE) / 100 END AS avg_review_score,
       review_count
FROM (
    SELECT p.product_id, p.category_name_en,
           count(DISTINCT i.order_id) AS total_orders,
           sum(CAST(i.price AS DECIMAL(24,6))) AS revenue,
           CAST(sum(CAST(i.price AS DECIMAL(24,6))) * 1000000 AS HUGEINT) AS ru,
           count(i.price) AS n,
           CAST(sum(r.review_score) AS HUGEINT) AS score_sum,
           count(r.review_score) AS n_scores,
           count(r.review_id) AS review_count
    FROM dim_products p
    JOIN fact_order_items i USING (product_id)
    JOIN fact_orders o USING (order_id)
    LEFT JOIN fact_reviews r USING (order_id)
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
) t
