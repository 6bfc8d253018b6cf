-- Typed reviews, one per review id and load batch (smallest by the listed columns, NULLs last).
SELECT review_id, order_id, review_score, has_comment, review_creation_ts, dw_load_ts
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY review_id, dw_load_ts
               ORDER BY order_id ASC NULLS LAST, review_score ASC NULLS LAST,
                        has_comment ASC NULLS LAST, review_creation_ts ASC NULLS LAST) AS rn
    FROM (
        SELECT nullif(nullif(nullif(review_id, 'NULL'), 'null'), '') AS review_id,
               nullif(nullif(nullif(order_id, 'NULL'), 'null'), '') AS order_id,
               CAST(CAST(nullif(nullif(nullif(review_score, 'NULL'), 'null'), '') AS DECIMAL(38,0)) AS BIGINT) AS review_score,
               coalesce(trim(nullif(nullif(nullif(review_comment_message, 'NULL'), 'null'), ''), ' ') <> '', false) AS has_comment,
               strptime(nullif(nullif(nullif(review_creation_date, 'NULL'), 'null'), ''), '%Y-%m-%d %H:%M:%S') AS review_creation_ts,
               _load_ts AS dw_load_ts
        FROM raw_reviews
    ) t
    WHERE review_id IS NOT NULL
) d
WHERE rn = 1
