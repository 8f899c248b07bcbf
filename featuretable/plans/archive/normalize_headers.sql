WITH header_cells AS (
    SELECT file_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS raw_name
    FROM {file_records}
    WHERE record_no = 0
),
named AS (
    SELECT *, trim(lower(regexp_replace(raw_name, '[^\pL\pN]+', '_', 'g')), '_') AS column_name FROM header_cells
)
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides FROM named
