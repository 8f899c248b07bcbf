SELECT row_no, ccn, state, survey_date, severity_letter, severity_weight
FROM {weighted_citations} LEFT JOIN {facilities} USING (ccn)
WHERE survey_date IS NULL OR survey_date >= (SELECT window_start FROM {default_settings})
