SELECT
    ccn,
    coalesce(assembled.state, 'Unknown') AS state,
    filled['number_of_certified_beds'] AS number_of_certified_beds,
    filled['average_number_of_residents_per_day'] AS average_number_of_residents_per_day,
    overall_rating,
    staffing_rating,
    rn_staffing_rating,
    qm_rating,
    coalesce(categories.ownership_type, 'Unknown') AS ownership_type,
    coalesce(categories.chain_owner, 'Unknown') AS chain_owner,
    coalesce(categories.in_hospital, 'Unknown') AS in_hospital,
    coalesce(categories.sprinkler_status, 'Unknown') AS sprinkler_status,
    coalesce(categories.resident_and_family_councils, 'Unknown') AS resident_and_family_councils,
    coalesce(city, 'Unknown') AS city,
    locations.county,
    locations.zip,
    filled['penalty_events_36mo'] AS penalty_events_36mo,
    filled['total_fines_usd_36mo'] AS total_fines_usd_36mo,
    had_any_payment_denial,
    last_health_survey_date,
    filled['days_since_last_health_survey'] AS days_since_last_health_survey,
    filled['severity_rate_per_100_beds'] AS severity_rate_per_100_beds,
    filled['vbp_incentive_multiplier'] AS vbp_incentive_multiplier,
    filled['qm_domain_z_state'] AS qm_domain_z_state,
    filled['qm_domain_z_us'] AS qm_domain_z_us,
    was_missing['number_of_certified_beds'] AS number_of_certified_beds_was_missing,
    was_missing['average_number_of_residents_per_day'] AS average_number_of_residents_per_day_was_missing,
    was_missing['penalty_events_36mo'] AS penalty_events_36mo_was_missing,
    was_missing['total_fines_usd_36mo'] AS total_fines_usd_36mo_was_missing,
    was_missing['days_since_last_health_survey'] AS days_since_last_health_survey_was_missing,
    was_missing['severity_rate_per_100_beds'] AS severity_rate_per_100_beds_was_missing,
    was_missing['vbp_incentive_multiplier'] AS vbp_incentive_multiplier_was_missing,
    was_missing['qm_domain_z_state'] AS qm_domain_z_state_was_missing,
    was_missing['qm_domain_z_us'] AS qm_domain_z_us_was_missing,
    county_freq,
    zip_freq
FROM {assemble_features} assembled
JOIN {filled_values} USING (ccn)
JOIN {encode_high_cardinality} locations USING (ccn)
JOIN (SELECT ccn, row_no FROM {clean_roster}) USING (ccn)
JOIN {normalize_categories} categories USING (row_no)
