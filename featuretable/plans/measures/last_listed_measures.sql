SELECT source, row_no, ccn, measure_id, unsigned AS value
FROM {typed_measures}
QUALIFY row_number() OVER (PARTITION BY ccn, measure_id ORDER BY source = 'mds' DESC, row_no DESC) = 1
