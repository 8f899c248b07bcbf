WITH located AS (
    SELECT state, measure_id, unsigned
    FROM {winning_measures} LEFT JOIN {facilities} USING (ccn)
    WHERE unsigned IS NOT NULL
),
states AS (
    SELECT state, measure_id, count(*) AS state_count, avg(unsigned) AS state_mean, stddev_samp(unsigned) AS state_std
    FROM located
    WHERE state IS NOT NULL
    GROUP BY ALL
),
nation AS (
    SELECT measure_id, count(*) AS us_count, avg(unsigned) AS us_mean, stddev_samp(unsigned) AS us_std
    FROM located
    GROUP BY ALL
)
SELECT * FROM states JOIN nation USING (measure_id)
