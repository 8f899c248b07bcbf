SELECT
    ccn,
    [number_of_certified_beds, average_number_of_residents_per_day,
        overall_rating, staffing_rating, rn_staffing_rating, qm_rating] AS tested
FROM {facilities}
