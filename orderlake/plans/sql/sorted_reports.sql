-- uses: daily_revenue, product_performance, payment_analysis, seller_performance
SELECT 'rpt_daily_revenue' AS report, row_number() OVER (ORDER BY order_date NULLS LAST) AS position,
       strftime(order_date, '%Y-%m-%d') AS item, gross_revenue AS amount FROM daily_revenue
UNION ALL
SELECT 'rpt_product_performance',
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id NULLS LAST, category_name_en NULLS LAST),
       product_id, total_revenue FROM product_performance
UNION ALL
SELECT 'rpt_payment_analysis', row_number() OVER (ORDER BY total_value DESC NULLS LAST, payment_type NULLS LAST),
       payment_type, total_value FROM payment_analysis
UNION ALL
SELECT 'rpt_seller_performance',
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS LAST, seller_city NULLS LAST,
                          seller_state NULLS LAST),
       seller_id, total_revenue FROM seller_performance
