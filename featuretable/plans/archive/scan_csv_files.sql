WITH raw AS (
    SELECT file_id, record_no, column_no, column_name, cells[column_no] AS cell
    FROM {file_records} JOIN {usable_columns} USING (file_id)
    WHERE record_no > 0
)
SELECT * REPLACE (@cell(cell) AS cell) FROM raw
