WITH snapshots AS (SELECT last_day(DATE '2023-12-01' + to_months(3 * i::INT)) AS snapshot_date FROM range(8) t(i)),
spine AS (
    SELECT snapshot_date, ccn, first(number_of_certified_beds ORDER BY row_no) AS beds
    FROM snapshots JOIN {cleaned_listings} ON received_at < snapshot_date
    WHERE ccn IS NOT NULL
    GROUP BY ALL
),
fined AS (
    SELECT
        snapshot_date,
        ccn,
        count(*) AS penalty_events_36mo,
        coalesce(sum(fine_amount), 0) AS total_fines_usd_36mo,
        max(is_denial) AS had_any_payment_denial
    FROM spine JOIN {typed_penalties} USING (ccn)
    WHERE received_at < snapshot_date AND coalesce(issued_date >= snapshot_date - 1080, true)
    GROUP BY ALL
),
cited AS (
    SELECT snapshot_date, ccn, sum(severity_weight) / nullif(beds, 0) * 100 AS severity_rate_per_100_beds
    FROM spine JOIN {weighted_citations} USING (ccn)
    WHERE received_at < snapshot_date AND coalesce(survey_date >= snapshot_date - 1080, true)
    GROUP BY snapshot_date, ccn, beds
),
inspected AS (
    SELECT
        snapshot_date,
        ccn,
        floor(epoch(snapshot_date::TIMESTAMP - max(surveyed)) / 86400)::BIGINT AS days_since_last_health_survey
    FROM spine JOIN {health_surveys} USING (ccn)
    WHERE received_at < snapshot_date
    GROUP BY snapshot_date, ccn
)
SELECT * EXCLUDE (beds)
FROM spine
LEFT JOIN fined USING (snapshot_date, ccn)
LEFT JOIN cited USING (snapshot_date, ccn)
LEFT JOIN inspected USING (snapshot_date, ccn)
