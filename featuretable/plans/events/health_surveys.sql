SELECT
    @ccn(provider_number) AS ccn,
    greatest(@date(health_survey_date), @date(prior_health_survey_date)) AS surveyed,
    received_at
FROM survey_dates
