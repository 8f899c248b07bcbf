WITH listed AS (
    SELECT ccn, measure_id, value
    FROM {winning_measures} JOIN measure_dictionary USING (measure_id)
    WHERE value IS NOT NULL
)
SELECT
    a.measure_id AS measure_a,
    b.measure_id AS measure_b,
    count(*) AS pair_count,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM listed a JOIN listed b ON a.ccn = b.ccn AND a.measure_id < b.measure_id
GROUP BY ALL
