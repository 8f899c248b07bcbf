WITH quartiles AS (
    SELECT measure_id, quantile_cont(unsigned, 0.25) AS q1, quantile_cont(unsigned, 0.75) AS q3
    FROM {typed_measures}
    GROUP BY measure_id
)
SELECT
    source, row_no, ccn, measure_id, unsigned AS value,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM {typed_measures} JOIN quartiles USING (measure_id)
WHERE unsigned < lower_fence - 1e-9 OR unsigned > upper_fence + 1e-9
