-- replace values_to_correlate by model_matrix
SELECT * FROM {correlation_matrix}
