-- replace health_surveys by archived_health_surveys
SELECT * FROM {survey_recency}
