WITH held AS (
    SELECT delivery, ccn, measure_id, value, period_end, source, row_no
    FROM {typed_measures}
    JOIN (VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2025-07-01'), (3, NULL)) AS deliveries(delivery, cutoff)
        ON received_at < cutoff OR cutoff IS NULL
    WHERE ccn IS NOT NULL AND measure_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery, ccn, measure_id ORDER BY period_end DESC NULLS LAST, source = 'mds' DESC, row_no DESC
    ) = 1
)
SELECT
    later.delivery, later.ccn, later.measure_id,
    CASE WHEN earlier.ccn IS NULL THEN 'new'
         WHEN earlier.period_end IS DISTINCT FROM later.period_end THEN 'newer' ELSE 'restated' END AS change,
    earlier.value AS old_value, later.value AS new_value,
    earlier.period_end AS old_period_end, later.period_end AS new_period_end,
    later.source, later.row_no
FROM held AS later
LEFT JOIN held AS earlier
    ON earlier.delivery = later.delivery - 1 AND earlier.ccn = later.ccn AND earlier.measure_id = later.measure_id
WHERE change != 'restated' OR earlier.value IS DISTINCT FROM later.value
