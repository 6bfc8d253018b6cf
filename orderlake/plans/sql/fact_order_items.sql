-- Typed order lines with a total; lines without a positive price are dropped.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       price + freight_value AS total_value, dw_load_ts
FROM (
    SELECT nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') AS order_id,
           CAST(CAST(nullif(nullif(nullif(order_item_id, 'NULL'), 'null'), '') AS DECIMAL(38,0)) AS BIGINT) AS order_item_id,
           nullif(nullif(nullif(product_id, 'NULL'), 'null'), '') AS product_id,
           nullif(nullif(nullif(seller_id, 'NULL'), 'null'), '') AS seller_id,
           CAST(nullif(nullif(nullif(price, 'NULL'), 'null'), '') AS DOUBLE) AS price,
           CAST(nullif(nullif(nullif(freight_value, 'NULL'), 'null'), '') AS DOUBLE) AS freight_value,
           _load_ts AS dw_load_ts
    FROM raw_order_items
) t
WHERE price > 0
