WITH pages AS (
    SELECT line_id, line,
           replace(regexp_extract(line, '(?s)&lttitle&gt(.*?)&lt/title&gt', 1), ',', '_') AS page,
           regexp_extract(line, '(?s)&lttext xml:space(.*?)&lt/text&gt', 1) AS body
    FROM wiki_dump_lines
    WHERE regexp_matches(line, '(?s)&lttitle&gt(.*?)&lt/title&gt')
      AND regexp_matches(line, '(?s)&lttext xml:space(.*?)&lt/text&gt')
),
complete_pages AS (
    SELECT line_id, line, page, body FROM pages WHERE page <> ''
)
SELECT page, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS versions
FROM complete_pages GROUP BY page HAVING count(*) >= 2
