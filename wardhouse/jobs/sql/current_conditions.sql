SELECT *,
       string_split(patient_reference, '/')[2] AS patient_id,
       string_split(encounter_reference, '/')[2] AS encounter_id
FROM silver_condition_history
WHERE __END_AT IS NULL
