WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
)
SELECT line_id, path, text FROM lines
WHERE strpos(text, 'https://docs.example.invalid/') > 0
