-- uses: current_orders
SELECT l.seller_id, count(*) AS late_orders, count(*) FILTER (WHERE o.carrier_ts > l.limit_ts) AS late_handover,
       count(*) FILTER (WHERE o.carrier_ts <= l.limit_ts) AS late_transport,
       count(*) FILTER (WHERE o.carrier_ts IS NULL OR l.limit_ts IS NULL) AS "unknown"
FROM (
    SELECT c.order_id, min(try_strptime(r.order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')) AS carrier_ts
    FROM current_orders c
    JOIN raw_orders r ON r.order_id = c.order_id AND r._load_ts = c.dw_load_ts
         AND trim(lower(r.order_status), ' ') = c.order_status
         AND try_strptime(r.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM c.purchase_ts
         AND nullif(nullif(nullif(r.customer_id, 'NULL'), 'null'), '') IS NOT DISTINCT FROM c.customer_id
         AND try_strptime(r.order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM c.approved_ts
         AND try_strptime(r.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM c.delivered_ts
         AND try_strptime(r.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM c.estimated_delivery_ts
    WHERE c.order_status = 'delivered' AND c.is_late
    GROUP BY 1
) o
JOIN (
    SELECT order_id, nullif(nullif(nullif(seller_id, 'NULL'), 'null'), '') AS seller_id,
           max(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS limit_ts
    FROM raw_order_items WHERE TRY_CAST(price AS DOUBLE) > 0 GROUP BY 1, 2
) l ON l.order_id = o.order_id
GROUP BY 1
