WITH cells AS (
    SELECT 'M' AS matrix, line_id, path, line FROM left_matrix_lines
    UNION ALL
    SELECT 'N', line_id, path, line FROM right_matrix_lines
),
mparsed AS (
    SELECT matrix, line_id, line,
           regexp_full_match(line, ' *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\t *([+-]?[0-9]+) *') AS ok,
           TRY_CAST(regexp_extract(line, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\t *([+-]?[0-9]+) *$', 1) AS BIGINT) AS i,
           TRY_CAST(regexp_extract(line, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\t *([+-]?[0-9]+) *$', 2) AS BIGINT) AS j,
           TRY_CAST(regexp_extract(line, '^ *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\t *([+-]?[0-9]+) *$', 3) AS BIGINT) AS value,
           TRY_CAST(nullif(regexp_extract(path, '(^|/)([A-Za-z]+)_([0-9]+)_([0-9]+)(/|$)', 3), '') AS BIGINT) AS nrows,
           TRY_CAST(nullif(regexp_extract(path, '(^|/)([A-Za-z]+)_([0-9]+)_([0-9]+)(/|$)', 4), '') AS BIGINT) AS ncols
    FROM cells
),
classified AS (
    SELECT *,
           CASE WHEN NOT ok OR i IS NULL OR j IS NULL OR value IS NULL THEN 'malformed'
                WHEN nrows IS NULL OR ncols IS NULL OR i < 1 OR i > nrows OR j < 1 OR j > ncols
                THEN 'out_of_range' END AS pre
    FROM mparsed
),
checked AS (
    SELECT matrix, line_id, line, i, j, value, nrows, ncols,
           CASE WHEN pre IS NOT NULL THEN pre
                WHEN count(*) OVER (PARTITION BY matrix, pre, i, j) > 1 THEN 'duplicate' END AS reason
    FROM classified
),
valid AS (
    SELECT matrix, i, j, value, nrows, ncols FROM checked WHERE reason IS NULL
)
SELECT matrix, line_id, line, reason FROM checked WHERE reason IS NOT NULL
