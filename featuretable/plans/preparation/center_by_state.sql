WITH features AS (
    SELECT
        ccn, state, number_of_certified_beds, average_number_of_residents_per_day, penalty_events_36mo,
        total_fines_usd_36mo, days_since_last_health_survey, severity_rate_per_100_beds, vbp_incentive_multiplier,
        qm_domain_z_state, qm_domain_z_us
    FROM {gold_features}
)
SELECT
    ccn,
    state,
    if(state = 'Unknown', NULL, COLUMNS('(.*_.*)') - median(COLUMNS('(.*_.*)')) OVER (PARTITION BY state))
        AS '\1_centered'
FROM features
