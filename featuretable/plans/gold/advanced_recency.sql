SELECT
    ccn,
    max(surveyed) AS last_health_survey_date,
    floor(epoch(TIMESTAMP '2026-03-31' - max(surveyed)) / 86400)::BIGINT AS days_since_last_health_survey
FROM {health_surveys}
WHERE ccn IS NOT NULL
GROUP BY ccn
