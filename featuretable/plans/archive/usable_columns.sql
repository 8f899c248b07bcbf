SELECT file_id, kind, column_no, column_name
FROM {normalize_headers} JOIN {file_statuses} USING (file_id)
WHERE status = 'loaded'
