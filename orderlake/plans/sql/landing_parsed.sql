-- Landing records: the whole file's text is cut where a newline lies outside quoted fields;
-- a quote opens a field only at the field's start.
SELECT file_name, regexp_extract(file_name, '^landing/([^/]+)/', 1) AS feed, idx, record_text,
       list_transform(regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(nullif(nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                               THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END,
                                          'NULL'), 'null'), '')) AS fields
FROM (
    SELECT file_name, generate_subscripts(texts, 1) - 1 AS idx, unnest(texts) AS record_text
    FROM (
        SELECT file_name, list_filter(list_transform(regexp_extract_all(
                   string_agg(line, chr(10) ORDER BY line_no) || chr(10),
                   '(?:"(?:[^"]|"")*(?:"(?:[^",\n][^,\n]*)?|$)|[^",\n][^,\n]*|)(?:,(?:"(?:[^"]|"")*(?:"(?:[^",\n][^,\n]*)?|$)|[^",\n][^,\n]*|))*(?:\n|$)'),
                   lambda r: CASE WHEN ends_with(r, chr(10)) THEN r[1:length(r) - 1] ELSE r END),
                   lambda r: r <> '') AS texts
        FROM landing_lines
        GROUP BY 1
    ) a
) b
