WITH sfields AS (
    SELECT line_id, string_split(line, chr(9)) AS f FROM rank_snapshot_lines
),
sparsed AS (
    SELECT line_id, f[1] AS page,
           CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS rank,
           regexp_replace(coalesce(f[3], ''), ',+$', '') AS third,
           len(f) AS n
    FROM sfields
),
state AS (
    SELECT page, arg_max(rank, line_id) AS rank,
           arg_max(CASE WHEN third = '' THEN []::VARCHAR[] ELSE string_split(third, ',') END,
                   line_id) AS links
    FROM sparsed
    WHERE n >= 2 AND page <> '' AND rank IS NOT NULL AND isfinite(rank)
    GROUP BY page
),
edges AS (
    SELECT src, dst, count(*)::DOUBLE / any_value(deg) AS share
    FROM (SELECT page AS src, len(links) AS deg, unnest(links) AS dst FROM state
          WHERE len(links) > 0)
    GROUP BY src, dst
),
vertices AS (
    SELECT page FROM state WHERE len(links) > 0
    UNION
    SELECT dst FROM edges
),
r0 AS (SELECT page, rank FROM state),
r1 AS (
    SELECT v.page, 0.15000000000000002 + 0.85 * coalesce(sum(r.rank * e.share), 0) AS rank
    FROM vertices v LEFT JOIN edges e ON e.dst = v.page LEFT JOIN r0 r ON r.page = e.src
    GROUP BY v.page
)
SELECT r.page, r.rank, coalesce(s.links, []::VARCHAR[]) AS links
FROM r1 r LEFT JOIN (SELECT page, links FROM state WHERE len(links) > 0) s ON s.page = r.page
