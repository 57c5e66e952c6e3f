WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
),
stop AS (
    SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term
    FROM stopword_lines
),
terms AS (
    SELECT line_id, doc, unnest(t) AS term, (generate_subscripts(t, 1) - 1)::INTEGER AS pos
    FROM (SELECT line_id, doc, regexp_extract_all(lower(text), '[a-z]+') AS t FROM lines)
),
kept AS (
    SELECT * FROM terms WHERE term NOT IN (SELECT term FROM stop)
),
tf AS (
    SELECT term, doc, count(*)::BIGINT AS tf FROM kept GROUP BY term, doc
)
SELECT term, count(*)::BIGINT AS docs, sum(tf)::BIGINT AS total FROM tf GROUP BY term
