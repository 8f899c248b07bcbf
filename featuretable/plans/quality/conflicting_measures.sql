SELECT
    ccn,
    measure_id,
    period_end,
    count(*) AS row_count,
    count(DISTINCT unsigned) AS distinct_values,
    min(unsigned) AS min_value,
    max(unsigned) AS max_value,
    count(DISTINCT source) = 2 AS both_sources,
    first(unsigned ORDER BY source = 'mds' DESC, row_no DESC) AS winning_value
FROM {typed_measures}
WHERE ccn IS NOT NULL AND measure_id IS NOT NULL AND period_end IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
