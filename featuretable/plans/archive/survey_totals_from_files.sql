SELECT @ccn(provider_number) AS ccn, column_name, coalesce(sum(@number(cell)), 0) AS total
FROM {conformed_records}
JOIN {scan_csv_files} USING (file_id, record_no)
ANTI JOIN {resolve_column_roles} USING (file_id, column_name)
WHERE kind = 'survey_summary' AND ccn IS NOT NULL
    AND regexp_matches(column_name, 'count|complaint|revisit|deficien|tag')
GROUP BY ALL
