-- uses: fact_order_items, fact_orders, fact_reviews
-- Lines of orders of every status per raw seller location, reviews attached per order.
SELECT seller_id, seller_city, seller_state, orders_fulfilled,
       CAST(round(total, 2) AS DOUBLE) AS total_revenue,
       CASE WHEN n_scores > 0 THEN CAST(sign(score_sum) * ((2 * abs(score_sum) * 100 + n_scores) // (2 * n_scores)) AS DOUBLE) / 100 END AS avg_review,
       late_deliveries
FROM (
    SELECT i.seller_id, s.seller_city, s.seller_state,
           count(DISTINCT i.order_id) AS orders_fulfilled,
           sum(CAST(i.total_value AS DECIMAL(24,6))) AS total,
           CAST(sum(r.review_score) AS HUGEINT) AS score_sum,
           count(r.review_score) AS n_scores,
           count(*) FILTER (WHERE o.is_late) AS late_deliveries
    FROM fact_order_items i
    JOIN fact_orders o USING (order_id)
    JOIN raw_sellers s ON s.seller_id = i.seller_id
    LEFT JOIN fact_reviews r USING (order_id)
    GROUP BY 1, 2, 3
) t
