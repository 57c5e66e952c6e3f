SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc, byte_offset,
       text, timezone('UTC', loaded_at) AS loaded_at,
       CAST(timezone('UTC', loaded_at) AS DATE) AS load_date
FROM text_lines
