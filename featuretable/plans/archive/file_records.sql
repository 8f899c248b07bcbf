-- The cells of every record of every file. The header is record 0.
WITH files AS (
    SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM extract_files
),
lines AS (
    SELECT file_id, kind, received_at, (generate_subscripts(lines, 1) - 1)::INT AS record_no, unnest(lines) AS line
    FROM files
)
SELECT
    * EXCLUDE (line),
    [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
FROM lines
