WITH history AS (
    SELECT ccn, issued_date AS event_date, 1 AS is_penalty, fine_amount, is_denial FROM {typed_penalties}
    UNION ALL BY NAME
    SELECT ccn, survey_date AS event_date, 1 AS is_citation, severity_weight FROM {weighted_citations}
)
SELECT
    ccn,
    coalesce(strftime(event_date, '%Y-%m'), 'undated') AS event_month,
    count(is_penalty) AS penalty_events,
    coalesce(sum(fine_amount), 0) AS total_fines_usd,
    coalesce(max(is_denial), 0) AS had_any_payment_denial,
    count(is_citation) AS citation_count,
    coalesce(sum(severity_weight), 0) AS severity_weight_sum
FROM history
WHERE ccn IS NOT NULL AND (event_date IS NULL OR event_date >= TIMESTAMP '2024-10-05')
GROUP BY ALL
