-- replace filled_values by values_filled_from_training
-- replace encode_high_cardinality by locations_from_training
SELECT * FROM {gold_features}
