-- uses: landing_parsed
SELECT r.feed, r.file_name, CAST(r.idx AS BIGINT) AS record_no, r.fields,
       len(r.fields) <> len(h.fields) AS rejected
FROM landing_parsed r JOIN landing_parsed h ON h.file_name = r.file_name AND h.idx = 0
WHERE r.idx > 0
