SELECT ccn, state, feature, observed
FROM {facilities} UNPIVOT INCLUDE NULLS (
    observed FOR feature IN (
        number_of_certified_beds, average_number_of_residents_per_day,
        overall_rating, staffing_rating, rn_staffing_rating, qm_rating
    )
)
