WITH first_records AS (
    SELECT patient_id, condition_name, min(recorded_time) AS index_time
    FROM current_conditions WHERE patient_id <> '' AND condition_name IS NOT NULL GROUP BY ALL
), own_means AS (
    SELECT patient_id, condition_name, observation_name,
           avg(value_numeric) FILTER (effective_timestamp < index_time) AS earlier,
           avg(value_numeric) FILTER (effective_timestamp >= index_time) AS later
    FROM first_records JOIN current_measurements USING (patient_id)
    WHERE effective_timestamp >= index_time - INTERVAL 2160 HOUR
      AND effective_timestamp < index_time + INTERVAL 2160 HOUR
    GROUP BY ALL
)
SELECT condition_name, observation_name, count(*) AS patients,
       avg(earlier) AS mean_before, avg(later) AS mean_after
FROM own_means
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY ALL
