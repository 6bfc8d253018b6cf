SELECT file_name, count(*) AS line_count, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS byte_count,
       max(arrived_ts) AS arrived_ts
FROM landing_lines GROUP BY 1
