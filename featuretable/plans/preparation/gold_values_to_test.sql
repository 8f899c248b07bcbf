WITH ordered AS (
    SELECT
        *,
        list_position([
            'number_of_certified_beds', 'average_number_of_residents_per_day', 'overall_rating', 'staffing_rating',
            'rn_staffing_rating', 'qm_rating', 'penalty_events_36mo', 'total_fines_usd_36mo',
            'days_since_last_health_survey', 'severity_rate_per_100_beds', 'vbp_incentive_multiplier',
            'qm_domain_z_state', 'qm_domain_z_us', 'county_freq', 'zip_freq'
        ], feature) AS turn
    FROM {gold_numbers}
)
SELECT ccn, list(value ORDER BY turn) AS tested FROM ordered WHERE turn IS NOT NULL GROUP BY ccn
