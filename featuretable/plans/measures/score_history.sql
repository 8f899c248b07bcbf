WITH quarters AS (SELECT last_day(DATE '2023-09-01' + to_months(3 * i::INT)) AS quarter_end FROM range(8) t(i)),
latest AS (
    SELECT quarter_end, ccn, measure_id, value
    FROM quarters JOIN {typed_measures} ON period_end::DATE <= quarter_end
    WHERE ccn IS NOT NULL AND measure_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quarter_end, ccn, measure_id ORDER BY period_end DESC, source = 'mds' DESC, row_no DESC
    ) = 1
),
zscores AS (
    SELECT
        quarter_end,
        ccn,
        value,
        CASE WHEN state IS NOT NULL AND min(value) OVER local < max(value) OVER local
             THEN (value - avg(value) OVER local) / stddev_samp(value) OVER local END AS qm_z_state,
        CASE WHEN min(value) OVER nation < max(value) OVER nation
             THEN (value - avg(value) OVER nation) / stddev_samp(value) OVER nation END AS qm_z_us
    FROM latest LEFT JOIN {facilities} USING (ccn)
    WINDOW local AS (PARTITION BY quarter_end, state, measure_id), nation AS (PARTITION BY quarter_end, measure_id)
)
SELECT
    quarter_end, ccn, count(value) AS measure_count,
    avg(qm_z_state) AS qm_domain_z_state, avg(qm_z_us) AS qm_domain_z_us
FROM zscores
GROUP BY ALL
