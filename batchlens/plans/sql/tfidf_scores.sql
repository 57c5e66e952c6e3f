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
    SELECT line_id, doc, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM lines
),
tf AS (
    SELECT term, doc, count(*)::BIGINT AS tf
    FROM terms WHERE term NOT IN (SELECT term FROM stop)
    GROUP BY term, doc
),
corpus AS (
    SELECT count(DISTINCT doc)::DOUBLE AS n FROM lines
),
dfs AS (
    SELECT term, count(*)::BIGINT AS docs FROM tf GROUP BY term
)
SELECT tf.term, tf.doc, tf.tf, dfs.docs, tf.tf * ln(corpus.n / dfs.docs) AS tfidf
FROM tf JOIN dfs USING (term), corpus
