-- uses: landing_parsed
SELECT r.file_name, CAST(r.idx AS BIGINT) AS record_no, CAST(len(r.fields) AS INTEGER) AS field_count,
       CAST(len(h.fields) AS INTEGER) AS expected_count, r.record_text
FROM landing_parsed r JOIN landing_parsed h ON h.file_name = r.file_name AND h.idx = 0
WHERE r.idx > 0 AND len(r.fields) <> len(h.fields)
