WITH once AS (
    SELECT DISTINCT line_id, text, timezone('UTC', loaded_at) AS t FROM text_lines
    WHERE loaded_at IS NOT NULL
)
SELECT date_trunc('hour', t) AS window_start,
       date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS lines,
       sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+')))::BIGINT AS tokens
FROM once GROUP BY 1, 2
