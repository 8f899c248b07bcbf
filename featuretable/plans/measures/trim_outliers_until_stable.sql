WITH RECURSIVE trimmed(measure_id, rounds, start_count, kept) AS (
    SELECT measure_id, 0, count(*), list(unsigned)
    FROM {winning_measures}
    WHERE unsigned IS NOT NULL
    GROUP BY measure_id
    UNION ALL
    SELECT
        measure_id,
        rounds + 1,
        start_count,
        [v FOR v IN kept IF v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9] AS inside
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
        FROM trimmed
    )
    WHERE len(inside) < len(kept)
),
stable AS (SELECT * FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY measure_id)),
described AS (
    SELECT
        measure_id, rounds, start_count, count(*) AS kept_count, avg(v) AS kept_mean, stddev_samp(v) AS kept_std,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM (SELECT measure_id, rounds, start_count, unnest(kept) AS v FROM stable)
    GROUP BY ALL
)
SELECT
    measure_id, rounds, start_count, kept_count,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, kept_mean, kept_std
FROM described
