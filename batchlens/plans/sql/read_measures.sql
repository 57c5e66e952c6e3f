WITH mfields AS (
    SELECT line_id, path, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM measure_lines
),
mparsed AS (
    SELECT line_id, len(f) AS n,
           CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS id,
           lower(f[2]) = 'true' AS gender,
           CASE WHEN regexp_full_match(trim(f[3]),
                     '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS height
    FROM mfields
),
measures AS (
    SELECT line_id, id, gender, height FROM mparsed
    WHERE n >= 3 AND id IS NOT NULL AND height IS NOT NULL
)
SELECT line_id, id, gender, height FROM measures
