SELECT
    ccn, state, number_of_certified_beds, average_number_of_residents_per_day,
    overall_rating, staffing_rating, rn_staffing_rating, qm_rating,
    ownership_type, chain_owner, in_hospital, sprinkler_status, resident_and_family_councils, city, county, zip
FROM {clean_roster}
WHERE ccn IS NOT NULL
