-- The facilities that are left after each of their tested values has been checked in turn.
WITH RECURSIVE remaining(ccn, tested) AS (
    SELECT ccn, tested FROM {values_to_test}
    UNION ALL
    SELECT ccn, tested[2:]
    FROM (
        SELECT *, quantile_cont(tested[1], 0.25) OVER () AS q1, quantile_cont(tested[1], 0.75) OVER () AS q3
        FROM remaining
    )
    WHERE tested[1] BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
)
SELECT ccn FROM remaining WHERE len(tested) = 0
