SELECT patient_id, observation_name, observation_id, effective_timestamp,
       value_numeric, value_text, value_boolean, count(*) OVER series AS observations
FROM current_observations
WHERE patient_id <> '' AND observation_name IS NOT NULL AND effective_timestamp IS NOT NULL
WINDOW series AS (PARTITION BY patient_id, observation_name)
QUALIFY row_number() OVER (series ORDER BY effective_timestamp DESC, observation_id DESC) = 1
