WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
),
tokens AS (
    SELECT line_id, doc, "offset", unnest(t) AS word,
           (generate_subscripts(t, 1) - 1)::INTEGER AS pos
    FROM (SELECT line_id, doc, "offset", regexp_extract_all(text, '[^ \t\n\r\f]+') AS t
          FROM lines)
)
SELECT word, doc, "offset", count(*)::BIGINT AS n FROM tokens GROUP BY word, doc, "offset"
