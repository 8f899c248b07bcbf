WITH counts(output, row_count, distinct_keys) AS (
    SELECT 'clean_provider_info', count(*), count(DISTINCT ccn) FROM {clean_roster}
    UNION ALL SELECT 'clean_penalties_36mo', count(*), count(DISTINCT ccn) FROM {penalty_rollup}
    UNION ALL SELECT 'clean_survey_dates', count(*), count(DISTINCT ccn) FROM {survey_recency}
    UNION ALL SELECT 'clean_survey_summary', count(*), count(DISTINCT ccn) FROM {survey_summary_totals}
    UNION ALL SELECT 'clean_health_citations_36mo', count(*), count(DISTINCT ccn) FROM {severity_rate}
    UNION ALL SELECT 'clean_vbp', count(*), count(DISTINCT ccn) FROM {incentive_lookup}
    UNION ALL SELECT 'clean_qm_long', count(*), count(DISTINCT ccn) FROM {measures_long}
    UNION ALL SELECT 'clean_qm_facility_zscores', count(*), count(DISTINCT ccn) FROM {facility_scores_benchmark}
    UNION ALL SELECT 'gold', count(*), count(DISTINCT ccn) FROM {gold_features}
    UNION ALL SELECT 'manifest', 36, NULL
)
SELECT output, row_count > 0 OR output = 'gold' AS written, row_count, distinct_keys FROM counts
