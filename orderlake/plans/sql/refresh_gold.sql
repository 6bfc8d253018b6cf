-- uses: daily_revenue, product_performance, customer_segments, payment_analysis, seller_performance
SELECT 'rpt_daily_revenue' AS table_name, count(*) AS row_count FROM daily_revenue
UNION ALL SELECT 'rpt_product_performance', count(*) FROM product_performance
UNION ALL SELECT 'rpt_customer_segments', count(*) FROM customer_segments
UNION ALL SELECT 'rpt_payment_analysis', count(*) FROM payment_analysis
UNION ALL SELECT 'rpt_seller_performance', count(*) FROM seller_performance
