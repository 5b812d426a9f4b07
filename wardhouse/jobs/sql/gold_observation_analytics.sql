SELECT observation_id, o.patient_id, encounter_id, gender, birth_date, category_name,
       observation_name, effective_timestamp, status, value_numeric, value_text, value_boolean
FROM current_observations o
LEFT JOIN current_patients p ON p.patient_id = o.patient_id
