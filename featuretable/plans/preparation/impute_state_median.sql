-- replace values_to_fill by roster_numbers
SELECT
    ccn,
    state,
    filled['number_of_certified_beds'] AS number_of_certified_beds,
    filled['average_number_of_residents_per_day'] AS average_number_of_residents_per_day,
    filled['overall_rating'] AS overall_rating,
    filled['staffing_rating'] AS staffing_rating,
    filled['rn_staffing_rating'] AS rn_staffing_rating,
    filled['qm_rating'] AS qm_rating,
    was_missing['number_of_certified_beds'] AS number_of_certified_beds_was_missing,
    was_missing['average_number_of_residents_per_day'] AS average_number_of_residents_per_day_was_missing,
    was_missing['overall_rating'] AS overall_rating_was_missing,
    was_missing['staffing_rating'] AS staffing_rating_was_missing,
    was_missing['rn_staffing_rating'] AS rn_staffing_rating_was_missing,
    was_missing['qm_rating'] AS qm_rating_was_missing
FROM {facilities} JOIN {filled_values} USING (ccn)
