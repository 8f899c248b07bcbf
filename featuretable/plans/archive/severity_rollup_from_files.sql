-- replace citation_extract by archived_citations
SELECT ccn, count(*) AS citation_count, sum(severity_weight) AS severity_weight_sum_36mo
FROM {weighted_citations}, {default_settings}
WHERE ccn IS NOT NULL AND coalesce(survey_date >= window_start, true)
GROUP BY ccn
