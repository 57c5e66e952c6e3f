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
)
SELECT CAST(rank AS FLOAT) AS rank, page FROM state ORDER BY CAST(rank AS FLOAT) DESC, page
