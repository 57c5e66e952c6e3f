WITH fields AS (
    SELECT line_id, path, line, regexp_extract(path, '[^/]*$', 0) AS relation,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM person_lines
),
parsed AS (
    SELECT line_id, path, line, relation, len(f) AS n,
           CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS id,
           f[2] AS name,
           CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(trim(f[4]),
                     '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS weight
    FROM fields
),
persons AS (
    SELECT line_id, relation, id, name, age, weight FROM parsed
    WHERE n >= 4 AND id IS NOT NULL AND age IS NOT NULL AND weight IS NOT NULL
)
SELECT id, name, age, weight FROM persons WHERE relation = 'left.csv'
EXCEPT
SELECT id, name, age, weight FROM persons WHERE relation <> 'left.csv'
