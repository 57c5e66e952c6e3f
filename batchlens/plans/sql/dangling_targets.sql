WITH pages AS (
    SELECT line_id, line,
           replace(regexp_extract(line, '(?s)&lttitle&gt(.*?)&lt/title&gt', 1), ',', '_') AS page,
           regexp_extract(line, '(?s)&lttext xml:space(.*?)&lt/text&gt', 1) AS body
    FROM (SELECT min(line_id) AS line_id, line FROM wiki_dump_lines GROUP BY line)
    WHERE regexp_matches(line, '(?s)&lttitle&gt(.*?)&lt/title&gt')
      AND regexp_matches(line, '(?s)&lttext xml:space(.*?)&lt/text&gt')
),
complete_pages AS (
    SELECT line_id, line, page, body FROM pages WHERE page <> ''
),
candidates AS (
    SELECT line_id, page AS src, unnest(cs) AS c, generate_subscripts(cs, 1) AS idx
    FROM (SELECT line_id, page, regexp_extract_all(body, '\[.+?\]') AS cs FROM complete_pages)
),
measured AS (
    SELECT line_id, src, idx, c,
           CASE WHEN starts_with(c, '[[') THEN 2 ELSE 1 END AS st,
           length(c) AS l,
           CASE WHEN strpos(c, '#') > 0 THEN strpos(c, '#') WHEN strpos(c, '|') > 0 THEN strpos(c, '|') ELSE strpos(c, ']') END AS en
    FROM candidates
),
accepted AS (
    SELECT line_id, src, idx,
           regexp_replace(substring(c, st + 1, greatest(en - st - 1, 0)), '\s', '_', 'g') AS dst
    FROM measured
    WHERE l >= st + 2 AND l <= 100
      AND substring(c, st + 1, 1) NOT IN ('#', ',', '.', '&', '''', '-', '{')
      AND strpos(c, ':') = 0 AND strpos(c, ',') = 0 AND strpos(c, '&') = 0
),
links AS (
    SELECT line_id, src,
           (row_number() OVER (PARTITION BY line_id ORDER BY idx))::INTEGER AS pos, dst
    FROM accepted WHERE dst <> ''
),
state AS (
    SELECT p.page, 1.0::DOUBLE AS rank,
           coalesce(list(l.dst ORDER BY l.line_id, l.pos) FILTER (WHERE l.dst IS NOT NULL),
                    []::VARCHAR[]) AS links
    FROM complete_pages p LEFT JOIN links l ON l.line_id = p.line_id
    GROUP BY p.page
)
SELECT dst AS target, count(*)::BIGINT AS in_links
FROM (SELECT unnest(links) AS dst FROM state)
WHERE dst NOT IN (SELECT page FROM state)
GROUP BY dst
