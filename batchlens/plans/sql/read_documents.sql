WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
)
SELECT path, any_value(doc) AS doc,
       string_agg(text, chr(10) ORDER BY "offset") AS text, count(*)::BIGINT AS lines
FROM lines GROUP BY path
