WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
),
terms AS (
    SELECT line_id, doc, unnest(t) AS term, (generate_subscripts(t, 1) - 1)::INTEGER AS pos
    FROM (SELECT line_id, doc, regexp_extract_all(lower(text), '[a-z]+') AS t FROM lines)
)
SELECT line_id, doc, pos, term FROM terms
