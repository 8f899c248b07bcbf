-- Every record of the usable files, with its cells by normalized name and by role.
WITH records AS (
    SELECT
        file_id,
        record_no,
        map_from_entries(list((column_name, cell))) AS named,
        map_from_entries(list((role, cell)) FILTER (role IS NOT NULL)) AS roles
    FROM {scan_csv_files} LEFT JOIN {resolve_column_roles} USING (file_id, column_name)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_no, roles['key'] AS provider_number
FROM records JOIN {file_statuses} USING (file_id)
