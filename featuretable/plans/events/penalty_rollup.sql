SELECT
    ccn,
    count(*) AS penalty_events_36mo,
    coalesce(sum(fine_amount), 0) AS total_fines_usd_36mo,
    max(is_denial) AS had_any_payment_denial
FROM {recent_penalties}
WHERE ccn IS NOT NULL
GROUP BY ccn
