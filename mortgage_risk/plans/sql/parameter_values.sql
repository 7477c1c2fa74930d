SELECT parameter_set, key1, key2, num_value AS value
FROM model_parameters
WHERE isfinite(num_value)
