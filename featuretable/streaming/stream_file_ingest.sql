SELECT file_id, kind, status, count(record_no) AS record_count, count(@ccn(provider_number)) AS keyed_records
FROM {file_statuses} LEFT JOIN {conformed_records} USING (file_id, kind, status)
GROUP BY ALL
