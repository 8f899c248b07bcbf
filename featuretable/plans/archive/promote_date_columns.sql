SELECT
    file_id,
    column_name,
    count(cell) AS filled_cells,
    count(@date(cell)) AS date_cells,
    date_cells > 0 AS promoted,
    min(@date(cell)) AS earliest,
    max(@date(cell)) AS latest
FROM {usable_columns} LEFT JOIN {scan_csv_files} USING (file_id, column_name)
WHERE kind = 'survey_dates' AND regexp_matches(column_name, 'date|survey|start|end')
GROUP BY file_id, column_name
