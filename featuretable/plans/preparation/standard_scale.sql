WITH scaled AS (
    SELECT
        ccn,
        feature,
        if(min(observed) OVER w = max(observed) OVER w, observed - observed,
           (observed - avg(observed) OVER w) / stddev_pop(observed) OVER w) AS value
    FROM {roster_numbers}
    WINDOW w AS (PARTITION BY feature)
)
PIVOT scaled ON feature IN (
    'number_of_certified_beds', 'average_number_of_residents_per_day',
    'overall_rating', 'staffing_rating', 'rn_staffing_rating', 'qm_rating'
) USING max(value) GROUP BY ccn
