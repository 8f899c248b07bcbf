SELECT *, roles['date'] AS survey_date, roles['severity'] AS scope_severity_code
FROM {conformed_records}
WHERE kind = 'citations'
