WITH spine AS (
    SELECT *, TIMESTAMP '2025-09-30' - to_days(30 * window_months) AS window_start
    FROM (SELECT ccn, number_of_certified_beds, unnest([6, 12, 24, 36, 60]) AS window_months FROM {facilities})
),
fined AS (
    SELECT
        ccn,
        window_months,
        count(*) AS penalty_events,
        coalesce(sum(fine_amount), 0) AS total_fines_usd,
        max(is_denial) AS had_any_payment_denial
    FROM spine JOIN {typed_penalties} USING (ccn)
    WHERE coalesce(issued_date >= window_start, true)
    GROUP BY ALL
),
cited AS (
    SELECT ccn, window_months, sum(severity_weight) AS severity_weight_sum
    FROM spine JOIN {weighted_citations} USING (ccn)
    WHERE coalesce(survey_date >= window_start, true)
    GROUP BY ALL
)
SELECT
    ccn, window_months, penalty_events, total_fines_usd, had_any_payment_denial, severity_weight_sum,
    severity_weight_sum / nullif(number_of_certified_beds, 0) * 100 AS severity_rate_per_100_beds
FROM spine LEFT JOIN fined USING (ccn, window_months) LEFT JOIN cited USING (ccn, window_months)
