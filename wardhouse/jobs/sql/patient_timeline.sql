WITH happenings AS (
    SELECT patient_id, admission_time AS event_time, 1 AS place, 'admission' AS event_type,
           encounter_id AS record_id, encounter_class AS "label"
    FROM current_encounters
    UNION ALL
    SELECT patient_id, recorded_time, 2, 'condition', condition_id, condition_name
    FROM current_conditions
    UNION ALL
    SELECT patient_id, effective_timestamp, 3, 'observation', observation_id, observation_name
    FROM current_observations
    UNION ALL
    SELECT patient_id, discharge_time, 4, 'discharge', encounter_id, encounter_class
    FROM current_encounters
)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY event_time, place, record_id) AS event_no,
       event_time, event_type, record_id, "label"
FROM happenings
WHERE patient_id <> '' AND event_time IS NOT NULL
