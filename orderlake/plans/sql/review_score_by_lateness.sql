-- uses: current_orders, fact_reviews
WITH r AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY dw_load_ts DESC,
                   order_id ASC NULLS LAST, review_score ASC NULLS LAST,
                   has_comment ASC NULLS LAST, review_creation_ts ASC NULLS LAST) AS rn
        FROM fact_reviews
    ) t WHERE rn = 1
)
SELECT delivery, count(*) AS reviews, avg(review_score) AS mean_score,
       CASE WHEN count(review_score) > 0 THEN
           CAST((2 * count(*) FILTER (WHERE review_score IN (1, 2)) * 10000 + count(review_score)) // (2 * count(review_score)) AS DOUBLE) / 100
       END AS low_pct
FROM (
    SELECT r.review_score,
           CASE WHEN o.is_late THEN 'late' WHEN o.delivery_delay_days IS NOT NULL THEN 'on_time' ELSE 'unknown' END AS delivery
    FROM r JOIN current_orders o ON o.order_id = r.order_id
) j
GROUP BY 1
