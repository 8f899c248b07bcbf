SELECT
    ccn,
    sum(severity_weight) AS severity_weight_sum_36mo,
    sum(severity_weight) / nullif(number_of_certified_beds, 0) * 100 AS severity_rate_per_100_beds
FROM {recent_weighted_citations} LEFT JOIN {facilities} USING (ccn)
WHERE ccn IS NOT NULL
GROUP BY ccn, number_of_certified_beds
