SELECT * FROM {file_statuses} WHERE status <> 'loaded'
