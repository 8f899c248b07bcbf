SELECT measure_id FROM measure_dictionary WHERE lower_is_better
