WITH once AS (
    SELECT DISTINCT line_id, path, byte_offset, text, loaded_at FROM text_lines
)
SELECT path, regexp_extract(path, '[^/]*$', 0) AS doc, count(*)::BIGINT AS lines,
       sum(strlen(text))::BIGINT AS bytes,
       sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+')))::BIGINT AS tokens,
       max(byte_offset)::BIGINT AS last_offset,
       timezone('UTC', min(loaded_at)) AS first_loaded_at
FROM once GROUP BY path
