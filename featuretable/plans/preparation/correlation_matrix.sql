WITH pairs AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM {values_to_correlate} a JOIN {values_to_correlate} b USING (ccn)
)
SELECT
    feature_a,
    feature_b,
    count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
