SELECT *
FROM {typed_measures}
WHERE ccn IS NOT NULL AND measure_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ccn, measure_id ORDER BY period_end DESC NULLS LAST, source = 'mds' DESC, row_no DESC
) = 1
