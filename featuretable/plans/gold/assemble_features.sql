SELECT * EXCLUDE (severity_weight_sum_36mo, row_no)
FROM {facilities}
LEFT JOIN {penalty_rollup} USING (ccn)
LEFT JOIN {survey_recency} USING (ccn)
LEFT JOIN {severity_rate} USING (ccn)
LEFT JOIN {incentive_lookup} USING (ccn)
LEFT JOIN {facility_scores_benchmark} USING (ccn)
