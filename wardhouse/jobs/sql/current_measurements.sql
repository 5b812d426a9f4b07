SELECT * FROM current_observations WHERE observation_name IS NOT NULL AND isfinite(value_numeric)
