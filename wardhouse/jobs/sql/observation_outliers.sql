SELECT observation_id, patient_id, observation_name, value_numeric,
       (value_numeric - avg(value_numeric) OVER kind) / stddev_samp(value_numeric) OVER kind AS z_score
FROM current_measurements
WINDOW kind AS (PARTITION BY observation_name)
QUALIFY min(value_numeric) OVER kind < max(value_numeric) OVER kind AND abs(z_score) > 3
