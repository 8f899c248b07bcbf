WITH judged AS (
    SELECT
        row_no,
        ccn,
        concat_ws(
            ',',
            if(ccn IS NULL OR ccn <> provider_number, 'bad_key', NULL),
            if(ccn IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY ccn), 'repeated_key', NULL),
            if(least(number_of_certified_beds, average_number_of_residents_per_day) < 0, 'negative_size', NULL),
            if(average_number_of_residents_per_day > number_of_certified_beds, 'residents_over_beds', NULL),
            if(least(overall_rating, staffing_rating, rn_staffing_rating, qm_rating) < 1
               OR greatest(overall_rating, staffing_rating, rn_staffing_rating, qm_rating) > 5, 'rating_range', NULL),
            if(stated_state IS NOT NULL AND state IS NULL, 'invalid_state', NULL)
        ) AS broken
    FROM {cleaned_listings}
)
SELECT row_no, ccn, if(broken = '', 'accepted', 'quarantined') AS status, nullif(broken, '') AS reasons FROM judged
