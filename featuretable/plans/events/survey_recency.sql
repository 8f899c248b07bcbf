SELECT ccn, max(surveyed) AS last_health_survey_date, min(@days_ago(surveyed)) AS days_since_last_health_survey
FROM {health_surveys}
WHERE ccn IS NOT NULL
GROUP BY ccn
