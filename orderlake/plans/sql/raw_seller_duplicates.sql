SELECT seller_id, count(*) AS row_count, count(DISTINCT seller_city) AS cities,
       count(DISTINCT seller_state) AS states, max(_load_ts) AS latest_load_ts
FROM raw_sellers GROUP BY seller_id HAVING count(*) > 1
