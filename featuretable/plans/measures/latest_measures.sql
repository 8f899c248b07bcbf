SELECT ccn, measure_id, value, period_start, period_end, source, row_no FROM {winning_measures}
