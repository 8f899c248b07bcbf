SELECT source, row_no, ccn, measure_id, value, period_start, period_end FROM {typed_measures}
