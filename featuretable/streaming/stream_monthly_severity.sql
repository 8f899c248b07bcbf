SELECT
    coalesce(state, 'Unknown') AS state,
    date_trunc('month', survey_date)::DATE AS survey_month,
    count(*) AS citation_count,
    sum(severity_weight) AS severity_weight_sum,
    count(*) FILTER (severity_weight = 8) AS top_weight_count
FROM {weighted_citations} LEFT JOIN {facilities} USING (ccn)
WHERE survey_date IS NOT NULL
GROUP BY ALL
