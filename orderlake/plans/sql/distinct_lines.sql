-- uses: fact_order_items
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value, total_value
FROM fact_order_items
