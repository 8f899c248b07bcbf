SELECT
    ccn,
    measure_id,
    state,
    value,
    CASE WHEN state IS NOT NULL AND min(value) OVER local < max(value) OVER local
         THEN (value - avg(value) OVER local) / stddev_samp(value) OVER local END AS qm_z_state,
    CASE WHEN min(value) OVER nation < max(value) OVER nation
         THEN (value - avg(value) OVER nation) / stddev_samp(value) OVER nation END AS qm_z_us
FROM {winning_measures} LEFT JOIN {facilities} USING (ccn)
WINDOW local AS (PARTITION BY state, measure_id), nation AS (PARTITION BY measure_id)
