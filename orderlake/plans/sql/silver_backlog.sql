SELECT t.name, r.consumed_until, count(f._load_ts) AS waiting_rows,
       count(DISTINCT f._load_ts) AS waiting_loads, min(f._load_ts) AS oldest_waiting_ts
FROM (VALUES ('fact_orders', 't_fact_orders'), ('fact_order_items', 't_fact_items'),
             ('fact_payments', 't_fact_payments'), ('fact_reviews', 't_fact_reviews'),
             ('dim_customers', 't_dim_customers'), ('dim_products', 't_dim_products')) t(name, task)
LEFT JOIN (SELECT name AS task, max(scheduled_time) AS consumed_until
           FROM task_runs WHERE state = 'SUCCEEDED' GROUP BY 1) r ON r.task = t.task
LEFT JOIN (SELECT 'fact_orders' AS name, _load_ts FROM raw_orders
           UNION ALL SELECT 'fact_order_items', _load_ts FROM raw_order_items
           UNION ALL SELECT 'fact_payments', _load_ts FROM raw_payments
           UNION ALL SELECT 'fact_reviews', _load_ts FROM raw_reviews
           UNION ALL SELECT 'dim_customers', _load_ts FROM raw_customers
           UNION ALL SELECT 'dim_products', _load_ts FROM raw_products) f
       ON f.name = t.name AND (r.consumed_until IS NULL OR f._load_ts > r.consumed_until)
GROUP BY 1, 2
