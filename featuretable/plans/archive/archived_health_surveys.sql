WITH health_columns AS (
    SELECT file_id, column_name
    FROM {usable_columns}
    WHERE contains(column_name, 'health') AND contains(column_name, 'date')
    QUALIFY contains(column_name, 'survey') = bool_or(contains(column_name, 'survey')) OVER (PARTITION BY file_id)
)
SELECT @ccn(provider_number) AS ccn, @date(cell) AS surveyed
FROM (
    SELECT provider_number, named[column_name] AS cell
    FROM {conformed_records} LEFT JOIN health_columns USING (file_id)
    WHERE kind = 'survey_dates'
)
