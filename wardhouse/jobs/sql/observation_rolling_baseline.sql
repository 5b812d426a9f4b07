SELECT observation_id, patient_id, observation_name, effective_timestamp, value_numeric,
       lag(value_numeric) OVER (PARTITION BY patient_id, observation_name
                                ORDER BY effective_timestamp, observation_id) AS previous_value,
       count(*) OVER week_before AS baseline_count,
       avg(value_numeric) OVER week_before AS baseline_mean
FROM current_measurements
WHERE patient_id <> '' AND effective_timestamp IS NOT NULL
WINDOW week_before AS (PARTITION BY patient_id, observation_name ORDER BY effective_timestamp
                       RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
