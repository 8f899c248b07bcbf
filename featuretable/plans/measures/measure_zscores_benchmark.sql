WITH benchmarks AS (
    SELECT * FROM state_us_averages QUALIFY row_number() OVER (PARTITION BY state, measure_id ORDER BY row_no) = 1
)
SELECT
    ccn,
    measure_id,
    state,
    value,
    direction * (unsigned - @number(state_mean)) / nullif(@number(state_std), 0) AS qm_z_state,
    direction * (unsigned - @number(us_mean)) / nullif(@number(us_std), 0) AS qm_z_us,
    benchmarks.row_no IS NOT NULL AS has_benchmark
FROM {winning_measures} LEFT JOIN {facilities} USING (ccn) LEFT JOIN benchmarks USING (state, measure_id)
