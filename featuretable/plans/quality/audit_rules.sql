WITH outcomes(rule, broken) AS (
    SELECT 'beds_negative', list(number_of_certified_beds < 0) FROM {cleaned_listings}
    UNION ALL SELECT 'residents_negative', list(average_number_of_residents_per_day < 0) FROM {cleaned_listings}
    UNION ALL SELECT 'residents_over_beds', list(average_number_of_residents_per_day > number_of_certified_beds)
        FROM {cleaned_listings}
    UNION ALL SELECT 'overall_rating_range', list(overall_rating NOT BETWEEN 1 AND 5) FROM {cleaned_listings}
    UNION ALL SELECT 'staffing_rating_range', list(staffing_rating NOT BETWEEN 1 AND 5) FROM {cleaned_listings}
    UNION ALL SELECT 'rn_staffing_rating_range', list(rn_staffing_rating NOT BETWEEN 1 AND 5) FROM {cleaned_listings}
    UNION ALL SELECT 'qm_rating_range', list(qm_rating NOT BETWEEN 1 AND 5) FROM {cleaned_listings}
    UNION ALL SELECT 'state_invalid', list(state IS NULL) FROM {cleaned_listings} WHERE stated_state IS NOT NULL
    UNION ALL SELECT 'proportion_range', list(value NOT BETWEEN 0 AND 1) FROM {clip_proportions}
    UNION ALL SELECT 'penalty_date_future', list(issued_date > '2025-09-30') FROM {typed_penalties}
    UNION ALL SELECT 'citation_date_future', list(survey_date > '2025-09-30') FROM {weighted_citations}
    UNION ALL SELECT 'survey_date_future', list(surveyed > '2025-09-30') FROM {health_surveys}
    UNION ALL SELECT 'period_end_future', list(period_end > '2025-09-30') FROM {typed_measures}
)
SELECT rule, coalesce(list_count(broken), 0) AS checked, coalesce(len([b FOR b IN broken IF b]), 0) AS violations
FROM outcomes
