WITH lines AS (
    SELECT DISTINCT line_id, path, regexp_extract(path, '[^/]*$', 0) AS doc,
           byte_offset AS "offset", text
    FROM text_lines
),
per_line AS (
    SELECT path, "offset", regexp_extract_all(text, '[A-Za-z]+') AS t FROM lines
),
numbered AS (
    SELECT path, t,
           coalesce(sum(len(t)) OVER (PARTITION BY path ORDER BY "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
           sum(len(t)) OVER (PARTITION BY path) AS n
    FROM per_line
),
letter_tokens AS (
    SELECT path, (start + generate_subscripts(t, 1) - 1)::BIGINT AS pos, unnest(t) AS word, n
    FROM numbered
),
pairs AS (
    SELECT a.path, a.pos, a.word, b.word AS neighbor, (b.pos - a.pos)::INTEGER AS distance
    FROM letter_tokens a JOIN letter_tokens b
      ON a.path = b.path AND b.pos > a.pos AND b.pos - a.pos < 5
),
counts AS (
    SELECT least(word, neighbor) AS word_a, greatest(word, neighbor) AS word_b,
           count(*)::BIGINT AS count
    FROM pairs GROUP BY 1, 2
)
SELECT word_a, word_b, count FROM counts
