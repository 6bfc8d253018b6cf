-- uses: current_orders, distinct_lines, newest_products, dim_customers, fact_reviews
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value, l.total_value,
       o.customer_id, o.order_status, o.purchase_ts, o.is_late,
       (SELECT any_value(p.category_name_en) FROM newest_products p WHERE p.product_id = l.product_id) AS category_name_en,
       s.seller_state, coalesce(c.location, f.location).city AS customer_city,
       coalesce(c.location, f.location).state AS customer_state, r.review_score
FROM distinct_lines l
JOIN current_orders o ON o.order_id = l.order_id
LEFT JOIN (
    SELECT seller_id, nullif(nullif(nullif(seller_state, 'NULL'), 'null'), '') AS seller_state
    FROM raw_sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _load_ts DESC,
                nullif(nullif(nullif(seller_state, 'NULL'), 'null'), '') ASC NULLS LAST) = 1
) s ON s.seller_id = l.seller_id
LEFT JOIN (
    SELECT customer_id, dw_start_ts, dw_end_ts, {'city': city, 'state': state} AS location FROM dim_customers
) c ON c.customer_id = o.customer_id AND o.purchase_ts >= c.dw_start_ts
       AND (c.dw_end_ts IS NULL OR o.purchase_ts < c.dw_end_ts)
LEFT JOIN (
    SELECT customer_id, {'city': city, 'state': state} AS location FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dw_start_ts) = 1
) f ON f.customer_id = o.customer_id
LEFT JOIN (
    SELECT order_id, review_score FROM fact_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dw_load_ts DESC, review_id,
                review_score ASC NULLS LAST) = 1
) r ON r.order_id = l.order_id
